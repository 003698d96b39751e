"""DuckDB statements that state what the TF-IDF and term-search queries return.

DuckDB lower-cases ``İ`` to a plain ``i``; the statements first spell it as
``i`` plus a combining dot, which is what full Unicode lower-casing gives.
"""

_TF = r"""
WITH terms AS (
    SELECT doc_id, title,
           regexp_extract_all(lower(replace(replace(regexp_replace(body, '<[^>]*>', ' ', 'g'), '\n', ''), 'İ', 'i' || chr(775))), '[a-z]+') AS t
    FROM wiki_articles
), tf AS (
    SELECT term, doc_id, count(*) AS tf FROM (SELECT doc_id, unnest(t) AS term FROM terms) GROUP BY term, doc_id
), dfreq AS (
    SELECT term, count(*) AS docs FROM tf GROUP BY term
), n AS (
    SELECT count(*) AS n FROM wiki_articles
)"""

TFIDF_SCORES_SQL = _TF + r"""
SELECT tf.term, tf.doc_id, tf.tf, tf.tf * ln((SELECT n FROM n) / dfreq.docs) AS score
FROM tf JOIN dfreq USING (term)
"""

TFIDF_SCORES_CODED_SQL = _TF + r"""
SELECT term, doc_id, tf, tf * ln((SELECT n FROM n)) AS score FROM tf
"""

DOCUMENT_FREQUENCY_SQL = _TF + "\nSELECT term, docs FROM dfreq\n"

_SEARCH = _TF + r""", results AS (
    SELECT row_number() OVER (ORDER BY tf.tf * ln((SELECT n FROM n) / dfreq.docs) DESC, tf.doc_id) AS rank,
           tf.doc_id, a.title, tf.tf * ln((SELECT n FROM n) / dfreq.docs) AS score
    FROM tf JOIN dfreq USING (term) JOIN wiki_articles a ON a.doc_id = tf.doc_id
    WHERE tf.term = 'cloud'
)"""

TFIDF_TERM_SEARCH_SQL = _SEARCH + "\nSELECT rank, doc_id, title, score FROM results\n"

ARTICLE_SEARCH_SQL = _TF + r""", searches AS (
    SELECT request_id, unnest(list_distinct(regexp_extract_all(lower(replace(typed, 'İ', 'i' || chr(775))), '[a-z]+'))) AS term
    FROM typed_phrases
), scored AS (
    SELECT s.request_id, tf.doc_id, sum(tf.tf * ln((SELECT n FROM n) / dfreq.docs)) AS score
    FROM searches s JOIN tf USING (term) JOIN dfreq USING (term) GROUP BY s.request_id, tf.doc_id
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY round(score, 6) DESC, doc_id) AS rank FROM scored
)
SELECT r.request_id, CAST(r.rank AS INTEGER) AS rank, r.doc_id, a.title, r.score
FROM ranked r JOIN wiki_articles a ON a.doc_id = r.doc_id WHERE r.rank <= 10
"""

SEARCH_WITH_VIEWS_SQL = _SEARCH + r""", raw AS (
    SELECT log_file, line, trim(line, ' ' || chr(9) || chr(13) || chr(10)) AS stripped FROM page_log
), split AS (
    SELECT *, string_split(stripped, ' ') AS f FROM raw
), parsed AS (
    SELECT len(f) AS n_fields, f[1] AS project, f[2] AS title,
           CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS views,
           TRY_CAST(try_strptime(regexp_extract(log_file, 'pagecounts-([0-9]{8})', 1), '%Y%m%d') AS DATE) AS day
    FROM split
), month AS (
    SELECT title, sum(views) AS month_views FROM parsed
    WHERE day IS NOT NULL AND n_fields = 4 AND regexp_matches(title, '\S') AND views IS NOT NULL AND project = 'en'
      AND NOT regexp_matches(title, '^(Media|Special|Talk|Portal|User|User_talk|Project|Project_talk|File|File_talk|MediaWiki|MediaWiki_talk|Template|Template_talk|Help|Help_talk|Category|Category_talk|Wikipedia|Wikipedia_talk):')
      AND NOT regexp_matches(title, '\.(jpg|gif|png|JPG|GIF|PNG|txt|ico)$')
      AND NOT regexp_matches(title, '^[a-z]')
      AND title NOT IN ('Main_Page', 'Search', '404_error/', 'Hypertext_Transfer_Protocol')
      AND day BETWEEN DATE '2024-11-01' AND DATE '2024-11-30'
    GROUP BY title
)
SELECT r.rank, r.doc_id, r.title, r.score, CAST(COALESCE(m.month_views, 0) AS BIGINT) AS month_views
FROM results r LEFT JOIN month m ON m.title = r.title
"""
