"""DuckDB statements that state what the operation-log queries return."""

KV_LATEST_VALUES_SQL = r"""
SELECT k, arg_max_null(v, seq) AS v, max(seq) AS seq FROM kv_ops WHERE op = 'put' GROUP BY k
"""

KV_SNAPSHOT_AS_OF_SQL = r"""
SELECT k, arg_max_null(v, seq) AS v, max(seq) AS seq FROM kv_ops
WHERE op = 'put' AND ts <= TIMESTAMPTZ '2024-11-15 00:00:00+00' GROUP BY k
"""

KV_RESOLVE_READS_SQL = r"""
SELECT g.seq, g.k, (SELECT arg_max_null(p.v, p.seq) FROM kv_ops p WHERE p.op = 'put' AND p.k = g.k AND p.seq < g.seq) AS v
FROM kv_ops g WHERE g.op = 'get'
"""

KV_STALE_READS_SQL = r"""
WITH reads AS (
    SELECT g.k, g.ts, (SELECT arg_max(p.ts, p.seq) FROM kv_ops p WHERE p.op = 'put' AND p.k = g.k AND p.seq < g.seq) AS written
    FROM kv_ops g WHERE g.op = 'get'
)
SELECT k, lag_seconds, count(*) AS gets, count(*) FILTER (written + to_seconds(lag_seconds) > ts) AS stale
FROM reads CROSS JOIN (VALUES (1), (60), (3600), (86400)) lags(lag_seconds) GROUP BY k, lag_seconds
"""
