"""DuckDB statements that state what the metric queries return."""

_CLEAN = r"""
WITH clean AS (
    SELECT DISTINCT metric, fleet, instance_id, ts, value FROM server_metrics WHERE value IS NOT NULL
)"""

FLEET_THROUGHPUT_ROLLUP_SQL = _CLEAN + r""", per AS (
    SELECT fleet, date_trunc('minute', ts) AS period_start, sum(value) AS total_rps,
           count(DISTINCT instance_id) AS instances
    FROM clean WHERE metric = 'RequestsPerSecond' GROUP BY ALL
), first AS (
    SELECT fleet, min(period_start) AS first_p FROM per WHERE total_rps > 4000 GROUP BY fleet
)
SELECT p.fleet, p.period_start, p.total_rps, p.instances, COALESCE(p.period_start = f.first_p, false) AS first_over
FROM per p LEFT JOIN first f USING (fleet)
"""

CPU_THRESHOLD_ALARMS_SQL = _CLEAN + r""", per AS (
    SELECT fleet, date_trunc('minute', ts) AS period_start, avg(value) AS avg_cpu
    FROM clean WHERE metric = 'CPUUtilization' GROUP BY ALL
), runs AS (
    SELECT a.*,
        (SELECT count(*) FROM per b WHERE b.fleet = a.fleet AND b.avg_cpu >= 90
            AND b.period_start BETWEEN a.period_start - INTERVAL 2 MINUTE AND a.period_start) AS n_high,
        (SELECT count(*) FROM per b WHERE b.fleet = a.fleet AND b.avg_cpu <= 70
            AND b.period_start BETWEEN a.period_start - INTERVAL 1 MINUTE AND a.period_start) AS n_low
    FROM per a
)
SELECT fleet, period_start, 'high' AS alarm, 2 AS signal, avg_cpu FROM runs WHERE n_high = 3
UNION ALL
SELECT fleet, period_start, 'low' AS alarm, -2 AS signal, avg_cpu FROM runs WHERE n_low = 2
"""

AUTOSCALING_REPLAY_SQL = r"""
WITH RECURSIVE alarms AS (
    SELECT fleet, period_start + INTERVAL 1 MINUTE AS ended, alarm FROM (""" + CPU_THRESHOLD_ALARMS_SQL + r""")
), changes AS (
    SELECT DISTINCT fleet, TIMESTAMPTZ '1970-01-01 00:00:00+00' AS changed_at, 'low' AS alarm, 3 AS instances FROM alarms
    UNION ALL
    SELECT a.fleet, min(a.ended), a.alarm, 8 - c.instances
    FROM changes c JOIN alarms a ON a.fleet = c.fleet AND a.alarm <> c.alarm AND a.ended >= c.changed_at + INTERVAL 3 MINUTE
    GROUP BY a.fleet, a.alarm, c.instances
)
SELECT * FROM changes WHERE changed_at > TIMESTAMPTZ '1970-01-01 00:00:00+00'
"""

INSTANCE_HEALTH_STATE_SQL = _CLEAN + r""", checks AS (
    SELECT instance_id, ts, value = 0 AS pass,
           lag(value = 0, 1) OVER w AS p1, lag(value = 0, 2) OVER w AS p2, lag(value = 0, 3) OVER w AS p3,
           lag(value = 0, 4) OVER w AS p4
    FROM clean WHERE metric = 'StatusCheckFailed'
    WINDOW w AS (PARTITION BY instance_id ORDER BY ts)
), verdicts AS (
    SELECT instance_id, ts,
           CASE WHEN pass AND p1 THEN 'healthy'
                WHEN NOT pass AND NOT p1 AND NOT p2 AND NOT p3 AND NOT p4 THEN 'unhealthy' END AS verdict
    FROM checks
)
SELECT instance_id, ts,
       last_value(verdict IGNORE NULLS) OVER (PARTITION BY instance_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS state
FROM verdicts
"""

EXACT_CPU_READINGS_BY_FLEET_HOUR_SQL = _CLEAN + r"""
SELECT fleet, date_trunc('hour', ts) AS hour_start, count(*) AS readings,
       quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.95) AS p95
FROM clean WHERE metric = 'CPUUtilization' GROUP BY ALL
"""

STREAM_PERIOD_STATS_SQL = _CLEAN + r"""
SELECT metric, fleet, date_trunc('minute', ts) AS period_start, count(*) AS readings, sum(value) AS total,
       sum(value) / count(*) AS average
FROM clean GROUP BY ALL
"""
