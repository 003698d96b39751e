"""DuckDB statements that state what the page-view queries return.

They run over views named after the input tables and serve as independent
checks of the Spark plans in ``cumulus.plans.pageviews``.
"""

# Shared parsing steps: stripped line, fields, typed views and bytes, file date.
_PARSED = r"""
WITH raw AS (
    SELECT log_file, line, trim(line, ' ' || chr(9) || chr(13) || chr(10)) AS stripped FROM page_log
), split AS (
    SELECT *, string_split(stripped, ' ') AS f FROM raw
), parsed AS (
    SELECT log_file, line, stripped, len(f) AS n_fields, f[1] AS project, f[2] AS title,
           CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS views,
           CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS bytes,
           TRY_CAST(try_strptime(regexp_extract(log_file, 'pagecounts-([0-9]{8})', 1), '%Y%m%d') AS DATE) AS day
    FROM split
)"""

_NOT_EXCLUDED = r"""
    NOT regexp_matches(title, '^(Media|Special|Talk|Portal|User|User_talk|Project|Project_talk|File|File_talk|MediaWiki|MediaWiki_talk|Template|Template_talk|Help|Help_talk|Category|Category_talk|Wikipedia|Wikipedia_talk):')
    AND NOT regexp_matches(title, '\.(jpg|gif|png|JPG|GIF|PNG|txt|ico)$')
    AND NOT regexp_matches(title, '^[a-z]')
    AND title NOT IN ('Main_Page', 'Search', '404_error/', 'Hypertext_Transfer_Protocol')"""

_MONTHLY = _PARSED + r""", articles AS (
    SELECT title, day, views FROM parsed
    WHERE day IS NOT NULL AND n_fields = 4 AND regexp_matches(title, '\S') AND views IS NOT NULL
      AND project = 'en' AND """ + _NOT_EXCLUDED + r"""
      AND day BETWEEN DATE '2024-11-01' AND DATE '2024-11-30'
), daily AS (
    SELECT title, day, CAST(sum(views) AS BIGINT) AS views FROM articles GROUP BY title, day
)"""

_HOURLY = _PARSED + r""", hourly AS (
    SELECT *, COALESCE(n_fields >= 3 AND length(title) > 0 AND views IS NOT NULL AND project = 'en' AND """ + _NOT_EXCLUDED + r"""
        AND title NOT IN ('Media', 'Special', 'Talk', 'Portal', 'User', 'User_talk', 'Project', 'Project_talk', 'File', 'File_talk', 'MediaWiki', 'MediaWiki_talk', 'Template', 'Template_talk', 'Help', 'Help_talk', 'Category', 'Category_talk', 'Wikipedia', 'Wikipedia_talk')
        AND title NOT IN ('jpg', 'gif', 'png', 'JPG', 'GIF', 'PNG', 'txt', 'ico'), false) AS kept
    FROM parsed
), kept AS (
    SELECT DISTINCT log_file, stripped, title, views FROM hourly WHERE kept
)"""

PAGE_LOG_PARSE_SQL = _PARSED + r"""
SELECT log_file, day, project, title, views, bytes FROM parsed
WHERE day IS NOT NULL AND n_fields = 4 AND regexp_matches(title, '\S') AND views IS NOT NULL
"""

DAILY_ARTICLE_VIEWS_SQL = _MONTHLY + r"""
SELECT title, day, views FROM daily
"""

TRENDING_ARTICLES_SQL = _MONTHLY + r""", history AS (
    SELECT d.day, d.title, d.views, (SELECT coalesce(sum(e.views), 0) FROM daily e WHERE e.title = d.title AND e.day BETWEEN d.day - 7 AND d.day - 1) AS before
    FROM daily d WHERE d.day >= DATE '2024-11-08'
)
SELECT day, row_number() OVER (PARTITION BY day ORDER BY 7 * views - before DESC, title) AS rank, title, views,
       before / 7 AS usual, (7 * views - before) / 7 AS rise
FROM history WHERE 7 * views > before
QUALIFY rank <= 10
"""

MONTHLY_POPULAR_ARTICLES_SQL = _MONTHLY + r""", totals AS (
    SELECT title, CAST(sum(views) AS BIGINT) AS total FROM daily GROUP BY title HAVING sum(views) > 100000
), cal AS (
    SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-11-01', DATE '2024-12-01', INTERVAL 1 DAY) t(d)
), grid AS (
    SELECT t.title, t.total, c.day, COALESCE(d.views, 0) AS views
    FROM totals t CROSS JOIN cal c LEFT JOIN daily d ON d.title = t.title AND d.day = c.day
)
SELECT title, total, list({'day': day, 'views': CAST(views AS BIGINT)} ORDER BY day) AS series
FROM grid GROUP BY title, total
"""

EXACT_DAILY_DISTINCT_TITLES_SQL = _MONTHLY + r"""
SELECT day, CAST(count(DISTINCT title) AS DOUBLE) AS approx_titles FROM articles GROUP BY day
"""

HOURLY_RAW_LINE_COUNT_SQL = r"""
SELECT log_file, count(*) AS lines FROM page_log GROUP BY log_file
"""

HOURLY_TOTAL_VIEWS_SQL = _PARSED + r"""
SELECT log_file, CAST(COALESCE(sum(views), 0) AS BIGINT) AS total_views FROM parsed GROUP BY log_file
"""

HOURLY_ARTICLE_COUNT_SQL = _HOURLY + r"""
SELECT log_file, count(DISTINCT CASE WHEN kept THEN stripped END) AS articles FROM hourly GROUP BY log_file
"""

HOURLY_ARTICLES_OVER_10K_SQL = _HOURLY + r"""
SELECT log_file, CAST(count(*) FILTER (WHERE views > 10000) AS BIGINT) AS over_10k FROM kept GROUP BY log_file
"""

HOURLY_MAX_FILM_VIEWS_SQL = _HOURLY + r"""
SELECT log_file, max(CASE WHEN contains(title, '(film)') THEN views END) AS max_views FROM kept GROUP BY log_file
"""

HOURLY_TOP_ARTICLE_SQL = _HOURLY + r"""
SELECT log_file, title, views FROM (
    SELECT log_file, title, views, row_number() OVER (PARTITION BY log_file ORDER BY views DESC, title) AS rn FROM kept
) WHERE rn = 1
"""

HOURLY_ARTICLE_RANKING_SQL = _HOURLY + r"""
SELECT log_file, title, views,
       row_number() OVER (PARTITION BY log_file ORDER BY views, title, stripped) AS pos
FROM kept
"""
