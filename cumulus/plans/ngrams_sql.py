"""DuckDB statements that state what the n-gram and next-word queries return."""

_COUNTS = r"""
WITH toks AS (
    SELECT line_id, list_transform(regexp_extract_all(line, '[A-Za-z]+'), lambda w: lower(w)) AS t FROM text_lines
), grams AS (
    SELECT array_to_string(list_slice(t, i, i + n - 1), ' ') AS ngram, n FROM (
        SELECT t, n, unnest(generate_series(1, len(t) - n + 1)) AS i FROM toks, range(1, 6) r(n) WHERE len(t) >= n
    )
), counts AS (
    SELECT ngram, CAST(n AS INTEGER) AS n, count(*) AS cnt FROM grams GROUP BY ngram, n
)"""

_KEPT = _COUNTS + r""", kept AS (
    SELECT regexp_extract(ngram, '^(.*) ', 1) AS phrase, regexp_extract(ngram, '[^ ]+$') AS word, cnt
    FROM counts WHERE n >= 2 AND cnt > 2
), scored AS (
    SELECT phrase, word, cnt, cnt / sum(cnt) OVER (PARTITION BY phrase) AS probability,
           row_number() OVER (PARTITION BY phrase ORDER BY cnt DESC, word) AS by_count,
           row_number() OVER (PARTITION BY phrase ORDER BY word) AS by_word
    FROM kept
)"""

NGRAM_COUNTS_SQL = _COUNTS + "\nSELECT ngram, n, cnt FROM counts\n"

TOP_NGRAMS_SQL = _COUNTS + r"""
SELECT n, CAST(rank AS INTEGER) AS rank, ngram, cnt FROM (
    SELECT n, ngram, cnt, row_number() OVER (PARTITION BY n ORDER BY cnt DESC, ngram) AS rank FROM counts
) WHERE rank <= 10
"""

NEXT_WORD_MODEL_SQL = _KEPT + "\nSELECT phrase, word, cnt, probability FROM scored WHERE by_count <= 5\n"

NEXT_WORD_MODEL_ALPHABETICAL_SQL = _KEPT + "\nSELECT phrase, word, cnt, probability FROM scored WHERE by_word <= 5\n"

PREDICT_NEXT_WORDS_SQL = _KEPT + r""", ends AS (
    SELECT line_id, array_to_string(list_slice(t, len(t) - least(4, len(t)) + 1, len(t)), ' ') AS phrase
    FROM toks WHERE len(t) >= 1
)
SELECT e.line_id, e.phrase, s.word, s.probability FROM ends e JOIN scored s ON s.phrase = e.phrase AND s.by_count <= 5
"""
