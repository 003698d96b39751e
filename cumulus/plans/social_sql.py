"""DuckDB statements that state what the friend-graph lookups return."""

FRIEND_ADJACENCY_LISTS_SQL = r"""
SELECT src, list_sort(list(CAST(dst AS VARCHAR))) AS friends FROM friend_links GROUP BY src
"""

LOGIN_CHECK_SQL = r"""
SELECT r.request_id, r.user_id, COALESCE(m.user_name, 'Unauthorized') AS name
FROM api_requests r LEFT JOIN members m ON m.user_id = r.user_id AND m.credential = r.credential
WHERE r.route = '/login'
"""

FRIEND_LIST_LOOKUP_SQL = r"""
WITH lists AS (SELECT src, list_sort(list(CAST(dst AS VARCHAR))) AS friends FROM friend_links GROUP BY src)
SELECT r.request_id, r.user_id, COALESCE(l.friends, CAST([] AS VARCHAR[])) AS friends
FROM api_requests r LEFT JOIN lists l ON l.src = r.user_id
WHERE r.route = '/friends'
"""

PHOTO_LOOKUP_SQL = r"""
SELECT r.request_id, r.user_id, p.photo_time, p.url
FROM api_requests r LEFT JOIN photos p ON p.user_id = r.user_id
WHERE r.route = '/photo'
"""

FRIEND_TIMELINE_SQL = r"""
WITH reqs AS (
    SELECT r.request_id, r.user_id, m.user_name
    FROM api_requests r LEFT JOIN members m ON m.user_id = r.user_id AND m.credential = r.credential
    WHERE r.route = '/timeline'
), friends AS (
    SELECT DISTINCT src, dst FROM friend_links
), entries AS (
    SELECT f.src, f.dst AS user_id, m.user_name AS name, p.photo_time, p.url
    FROM friends f JOIN photos p ON p.user_id = f.dst LEFT JOIN members m ON m.user_id = f.dst
), per_user AS (
    SELECT src, list({'user_id': user_id, 'name': name, 'photo_time': photo_time, 'url': url}
                     ORDER BY photo_time ASC NULLS FIRST, name ASC NULLS FIRST, url ASC NULLS FIRST, user_id) AS photos
    FROM entries GROUP BY src
)
SELECT q.request_id, COALESCE(q.user_name, 'Unauthorized') AS name,
       CASE WHEN q.user_name IS NULL OR u.photos IS NULL THEN [] ELSE u.photos END AS photos
FROM reqs q LEFT JOIN per_user u ON u.src = q.user_id
"""

FRIEND_SUGGESTIONS_SQL = r"""
WITH follows AS (SELECT DISTINCT src, dst FROM friend_links WHERE src <> dst),
paths AS (
    SELECT a.src AS user_id, b.dst AS friend_id, count(*) AS mutual
    FROM follows a JOIN follows b ON a.dst = b.src WHERE a.src <> b.dst GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY mutual DESC, friend_id) AS rank
    FROM paths p WHERE NOT EXISTS (SELECT 1 FROM follows f WHERE f.src = p.user_id AND f.dst = p.friend_id)
)
SELECT user_id, CAST(rank AS INT) AS rank, friend_id, mutual FROM ranked WHERE rank <= 10
"""

FRIEND_TIMELINE_INCREMENTAL_SQL = r"""
WITH changed AS (
    SELECT src, dst, arg_max(op, seq) AS op FROM follow_events WHERE op IN ('follow', 'unfollow') GROUP BY src, dst
), follows AS (
    SELECT src, dst FROM changed WHERE op = 'follow'
    UNION
    SELECT src, dst FROM friend_links l WHERE NOT EXISTS (SELECT 1 FROM changed c WHERE c.src = l.src AND c.dst = l.dst)
), posted AS (
    SELECT user_id, arg_max({'photo_time': photo_time, 'url': url}, seq) AS p FROM photo_events GROUP BY user_id
), latest AS (
    SELECT user_id, p.photo_time AS photo_time, p.url AS url FROM posted
    UNION ALL
    SELECT user_id, photo_time, url FROM photos o WHERE NOT EXISTS (SELECT 1 FROM posted c WHERE c.user_id = o.user_id)
)
SELECT f.src AS user_id, f.dst AS friend_id, m.user_name AS name, l.photo_time, l.url
FROM follows f JOIN latest l ON l.user_id = f.dst LEFT JOIN members m ON m.user_id = f.dst
"""
