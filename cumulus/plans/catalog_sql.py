"""DuckDB statements that state what the catalogue and sales queries return."""

_JOINED = r"""
WITH joined AS (
    SELECT s.track_id, s.sale_date, s.sales_count, g.title, g.song_id, g.release, g.artist_id, g.artist_mbid,
           g.artist_name, g.duration, g.artist_familiarity, g.artist_hotness, g.year
    FROM track_sales s JOIN songs g ON s.track_id = g.track_id
)"""

SONG_SALES_JOIN_SQL = _JOINED + "\nSELECT * FROM joined\n"

LONGEST_SONGS_SQL = r"""
SELECT track_id, duration FROM songs WHERE duration = (SELECT max(duration) FROM songs)
"""

SONG_SEARCH_CASE_SENSITIVE_SQL = r"""
SELECT * FROM songs
WHERE COALESCE(contains(title, 'The Night Owls'), false)
   OR COALESCE(contains(release, 'The Night Owls'), false)
   OR COALESCE(contains(artist_name, 'The Night Owls'), false)
"""

SONG_SEARCH_IGNORE_CASE_SQL = r"""
SELECT * FROM songs
WHERE COALESCE(contains(lower(title), 'the night owls'), false)
   OR COALESCE(contains(lower(release), 'the night owls'), false)
   OR COALESCE(contains(lower(artist_name), 'the night owls'), false)
"""

ARTIST_SONG_COUNT_SQL = r"""
SELECT CAST(count(*) FILTER (WHERE lower(artist_name) = lower('The Night Owls')) AS BIGINT) AS songs FROM songs
"""

TOP_SINGLE_SALE_ARTIST_SQL = _JOINED + r"""
SELECT artist_name, sales_count FROM joined WHERE sales_count IS NOT NULL
ORDER BY sales_count DESC, artist_name, track_id, sale_date LIMIT 1
"""

SALES_BY_ARTIST_SQL = _JOINED + r"""
SELECT artist_name, CAST(sum(sales_count) AS BIGINT) AS total_sales, count(*) AS sales_rows
FROM joined GROUP BY artist_name
"""

SALES_BY_ARTIST_FOLDED_SQL = _JOINED + r"""
SELECT lower(artist_name) AS artist_key, CAST(sum(sales_count) AS BIGINT) AS total_sales, count(*) AS sales_rows
FROM joined GROUP BY lower(artist_name)
"""

TOP_ARTIST_BY_SALES_SQL = _JOINED + r"""
SELECT artist_name, CAST(sum(sales_count) AS BIGINT) AS total_sales
FROM joined GROUP BY artist_name ORDER BY total_sales DESC NULLS LAST, artist_name LIMIT 1
"""

TOP_ARTIST_BY_SALES_FOLDED_SQL = _JOINED + r"""
SELECT lower(artist_name) AS artist_key, CAST(sum(sales_count) AS BIGINT) AS total_sales
FROM joined GROUP BY lower(artist_name) ORDER BY total_sales DESC NULLS LAST, artist_key LIMIT 1
"""

THIRD_YEAR_BY_SONGS_SQL = r"""
SELECT year, count(*) AS songs FROM songs WHERE year IS NOT NULL AND year <> 0
GROUP BY year ORDER BY songs DESC, year LIMIT 1 OFFSET 2
"""

THIRD_ARTIST_BY_SONGS_SQL = r"""
SELECT artist_id, min(artist_name) AS artist_name, count(*) AS songs FROM songs
GROUP BY artist_id ORDER BY songs DESC, artist_id LIMIT 1 OFFSET 2
"""

THIRD_ARTIST_BY_HIT_ROWS_SQL = _JOINED + r"""
SELECT artist_name, CAST(count(*) FILTER (WHERE sales_count > 50) AS BIGINT) AS hits
FROM joined GROUP BY artist_name ORDER BY hits DESC, artist_name LIMIT 1 OFFSET 2
"""

THIRD_ARTIST_BY_HIT_SONGS_SQL = _JOINED + r""", per_track AS (
    SELECT artist_name, track_id, sum(sales_count) AS total FROM joined GROUP BY artist_name, track_id
)
SELECT artist_name, CAST(count(*) FILTER (WHERE total > 50) AS BIGINT) AS hit_songs
FROM per_track GROUP BY artist_name ORDER BY hit_songs DESC, artist_name LIMIT 1 OFFSET 2
"""

ARTIST_TOTAL_SALES_SQL = _JOINED + r"""
SELECT CAST(sum(sales_count) AS BIGINT) AS total_sales FROM joined WHERE artist_id = 'ARH0TQ7K2Z9000000A'
"""

SALES_STAR_ROLLUP_SQL = _JOINED + r"""
SELECT artist_id, sale_date, CAST(sum(sales_count) AS BIGINT) AS units, count(DISTINCT track_id) AS tracks,
       count(*) AS sales_rows
FROM joined GROUP BY artist_id, sale_date
"""

SALES_CUBE_SQL = _JOINED + r"""
SELECT artist_id, sale_week, year, CAST(sum(sales_count) AS BIGINT) AS units, count(DISTINCT track_id) AS tracks,
       count(*) AS sales_rows
FROM (SELECT artist_id, CAST(date_trunc('week', sale_date) AS DATE) AS sale_week, COALESCE(year, 0) AS year, sales_count, track_id FROM joined)
GROUP BY CUBE (artist_id, sale_week, year)
"""

SONGS_DURATION_LAYOUT_SQL = "SELECT * FROM songs\n"

SALES_BUCKETED_LAYOUT_SQL = "SELECT * FROM track_sales\n"
