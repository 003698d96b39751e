"""Fleet metric rollups, scaling alarms, health states and CPU percentiles.

``server_metrics`` holds one-minute readings per instance.  Rows equal in
(instance_id, metric, ts) are copies and count once; NULL values are
ignored.  Periods are 60-second tumbling windows aligned to the UTC minute.

Per-period aggregates are combined map-side, so a fleet holding most
instances never lands in one task.  The alarm rules then run over the
per-(fleet, minute) aggregates, whose size grows with the time span, not
with the number of readings.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from cumulus.operators.sequences import last_non_null, previous_values
from cumulus.sources.tables import read_table

CPU = "CPUUtilization"
RPS = "RequestsPerSecond"
STATUS = "StatusCheckFailed"
THROUGHPUT_TARGET = 4000.0
HIGH_CPU, HIGH_RUN, HIGH_SIGNAL = 90.0, 3, 2
LOW_CPU, LOW_RUN, LOW_SIGNAL = 70.0, 2, -2
HEALTHY_RUN, UNHEALTHY_RUN = 2, 5
PERCENTILE_ACCURACY = 10_000
LEAST_INSTANCES, MOST_INSTANCES = 3, 5
COOLDOWN_SECONDS = 180


def clean_readings(metrics: DataFrame) -> DataFrame:
    """One row per (instance, metric, ts), NULL values dropped."""
    return metrics.dropDuplicates(["instance_id", "metric", "ts"]).where(F.col("value").isNotNull())


def readings(spark: SparkSession, base_dir: str, metric: str | None = None) -> DataFrame:
    rows = read_table(spark, base_dir, "server_metrics")
    if metric is not None:
        rows = rows.where(F.col("metric") == F.lit(metric))
    return clean_readings(rows)


def period_start(ts: str = "ts", seconds: int = 60) -> F.Column:
    if seconds == 60:
        return F.date_trunc("minute", F.col(ts))
    return F.window(F.col(ts), f"{seconds} seconds").start


def throughput_rollup(rps: DataFrame, target: float = THROUGHPUT_TARGET) -> DataFrame:
    """Per (fleet, period): summed rate, instances, and whether it is the fleet's first period over target."""
    per = rps.groupBy("fleet", period_start().alias("period_start")).agg(
        F.sum("value").alias("total_rps"), F.count_distinct("instance_id").alias("instances")
    )
    return mark_first_over(per, target)


def mark_first_over(per: DataFrame, target: float = THROUGHPUT_TARGET) -> DataFrame:
    """Add ``first_over``: true only for each fleet's earliest period with ``total_rps`` above target."""
    first = per.where(F.col("total_rps") > F.lit(target)).groupBy("fleet").agg(
        F.min("period_start").alias("_first")
    )
    out = per.join(first, "fleet", "left")
    return out.select(
        "fleet", "period_start", "total_rps", "instances",
        F.coalesce(F.col("period_start") == F.col("_first"), F.lit(False)).alias("first_over"),
    )


def fleet_throughput_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return throughput_rollup(readings(spark, base_dir, RPS))


def period_averages(cpu: DataFrame) -> DataFrame:
    return cpu.groupBy("fleet", period_start().alias("period_start")).agg(F.avg("value").alias("avg_cpu"))


def alarm_flags(averages: DataFrame) -> DataFrame:
    """Per (fleet, period): ``avg_cpu`` and whether the high and low rules hold there.

    High holds at a period when it and the two periods before all average at
    least 90; low when it and the one before average at most 70.  A missing
    period breaks a run: the frames are ranges over the period number, so a
    gap leaves fewer rows in the frame.  The window per fleet runs over
    per-minute averages, whose count grows with the time span only.
    """
    p = (F.unix_seconds("period_start") / 60).cast("long")
    avg = averages.withColumn("_p", p)
    w_high = Window.partitionBy("fleet").orderBy("_p").rangeBetween(-(HIGH_RUN - 1), 0)
    w_low = Window.partitionBy("fleet").orderBy("_p").rangeBetween(-(LOW_RUN - 1), 0)
    return avg.select(
        "fleet", "period_start", "avg_cpu",
        (F.count_if(F.col("avg_cpu") >= HIGH_CPU).over(w_high) == HIGH_RUN).alias("high"),
        (F.count_if(F.col("avg_cpu") <= LOW_CPU).over(w_low) == LOW_RUN).alias("low"),
    )


def alarms_from_flags(flags: DataFrame) -> DataFrame:
    """One alarm row per (fleet, period, rule) that holds."""
    high = flags.where("high").select(
        "fleet", "period_start", F.lit("high").alias("alarm"), F.lit(HIGH_SIGNAL).alias("signal"), "avg_cpu"
    )
    low = flags.where("low").select(
        "fleet", "period_start", F.lit("low").alias("alarm"), F.lit(LOW_SIGNAL).alias("signal"), "avg_cpu"
    )
    return high.unionByName(low)


def threshold_alarms(averages: DataFrame) -> DataFrame:
    """Alarm rows from per-(fleet, period) averages."""
    return alarms_from_flags(alarm_flags(averages))


def cpu_threshold_alarms(spark: SparkSession, base_dir: str) -> DataFrame:
    return threshold_alarms(period_averages(readings(spark, base_dir, CPU)))


def replay_scaling(alarms: DataFrame, least: int = LEAST_INSTANCES, most: int = MOST_INSTANCES, cooldown: int = COOLDOWN_SECONDS) -> DataFrame:
    """``(fleet, changed_at, alarm, instances)`` for each change of size that the alarms would have caused.

    A fleet starts with ``least`` instances.  At the end of an alarm's period
    its signal is added, within ``least`` and ``most``, unless the last change
    is less than ``cooldown`` seconds ago.  Whether an alarm acts depends on
    all before it, so a task goes through a fleet's alarms in order: at most
    one a minute, however many instances report.
    """

    def replay(fleet: pd.DataFrame) -> pd.DataFrame:
        instances, changes = least, []
        for row in fleet.sort_values("ended").itertuples():
            size = min(most, max(least, instances + row.signal))
            if size != instances and (not changes or row.ended - changes[-1][1] >= cooldown):
                instances = size
                changes.append((row.fleet, row.ended, row.alarm, size))
        return pd.DataFrame(changes, columns=["fleet", "ended", "alarm", "instances"])

    ended = alarms.select("fleet", "alarm", "signal", (F.unix_seconds("period_start") + 60).alias("ended"))
    changes = ended.groupBy("fleet").applyInPandas(replay, "fleet string, ended bigint, alarm string, instances int")
    return changes.select("fleet", F.timestamp_seconds("ended").alias("changed_at"), "alarm", "instances")


def autoscaling_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each fleet would have grown or shrunk by its CPU alarms."""
    return replay_scaling(cpu_threshold_alarms(spark, base_dir))


def health_states(checks: DataFrame, bucket: str = "hour", seeds: DataFrame | None = None) -> DataFrame:
    """``(instance_id, ts, state)`` after every status check in ``checks``.

    A reading passes when its value is 0.  After two passes in a row the
    state is healthy, after five failures in a row unhealthy, otherwise it
    stays as it was (NULL until a rule first holds).  Each instance's
    readings are cut into time buckets, with the last readings and the last
    verdict of earlier buckets carried in.

    ``seeds`` (``instance_id, ts, value, state``) are earlier readings with
    known states that precede ``checks``; they seed the run lengths and the
    carried state and are not returned.  Streams use them to recompute only
    the readings from the earliest changed one onward.
    """
    marked = checks.select(
        "instance_id", "ts", (F.col("value") == 0).alias("_pass"),
        F.lit(None).cast("string").alias("_seed"), F.lit(False).alias("_is_seed"),
    )
    if seeds is not None:
        marked = marked.unionByName(
            seeds.select(
                "instance_id", "ts", (F.col("value") == 0).alias("_pass"),
                F.col("state").cast("string").alias("_seed"), F.lit(True).alias("_is_seed"),
            )
        )
    marked = marked.withColumn("_bucket", F.date_trunc(bucket, "ts"))
    lookback = max(HEALTHY_RUN, UNHEALTHY_RUN) - 1
    with_prev = previous_values(marked, ["instance_id"], ["ts"], "_bucket", "_pass", lookback, out_col="_prev")
    recent_pass = F.slice("_prev", -(HEALTHY_RUN - 1), HEALTHY_RUN - 1)
    recent_fail = F.slice("_prev", -(UNHEALTHY_RUN - 1), UNHEALTHY_RUN - 1)
    healthy = F.col("_pass") & (F.size("_prev") >= HEALTHY_RUN - 1) & F.forall(recent_pass, lambda x: x)
    unhealthy = ~F.col("_pass") & (F.size("_prev") >= UNHEALTHY_RUN - 1) & F.forall(recent_fail, lambda x: ~x)
    verdict = F.when(healthy, F.lit("healthy")).when(unhealthy, F.lit("unhealthy"))
    verdicts = with_prev.withColumn(
        "_verdict", F.when(F.col("_is_seed"), F.col("_seed")).otherwise(verdict)
    ).drop("_prev")
    states = last_non_null(verdicts, ["instance_id"], ["ts"], "_bucket", "_verdict", "state")
    return states.where(~F.col("_is_seed")).select("instance_id", "ts", "state")


def instance_health_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return health_states(readings(spark, base_dir, STATUS))


def cpu_percentiles_by_fleet(spark: SparkSession, base_dir: str, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate median and 95th percentile of CPU per fleet and UTC hour (rank error 1/accuracy)."""
    cpu = readings(spark, base_dir, CPU)
    per = cpu.groupBy("fleet", F.timestamp_seconds(F.floor(F.unix_seconds("ts") / 3600) * 3600).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx("value", [0.5, 0.95], accuracy).alias("_q"),
    )
    return per.select("fleet", "hour_start", "readings", F.get("_q", 0).alias("p50"), F.get("_q", 1).alias("p95"))
