"""Metric rollups, alarms and health states maintained on the metric stream.

Readings are stored by day, with one row per (instance_id, metric, ts), so a
copy counts once whenever it arrives.  Each micro-batch then counts the
periods that it touches anew from the stored readings of their hours.  Late
rows are added to their own period, whatever their arrival order, and the
stream itself holds no state that could grow.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cumulus.operators.ranking import top_k_per_group
from cumulus.plans import metrics
from cumulus.streaming.runner import job_folder, read_stream, run_available
from cumulus.streaming.sinks import StreamTable

#: How long after its time a reading may arrive and still decide an alarm.
ALARM_DELAY = dt.timedelta(days=10)


def _hour(ts: str) -> Column:
    return F.floor(F.unix_seconds(F.col(ts)) / 3600)


def _by_day(rows: DataFrame) -> DataFrame:
    """Gather each day's rows in few tasks, so that late readings of many days don't make each task write a file for each of them."""
    return rows.hint("rebalance", "day")


def _kept_totals(
    spark: SparkSession, base_dir: str, out: str, metric: str | None, keys: dict[str, str], totals: dict[str, tuple[str, Column]],
    max_files_per_trigger: int | None, after: Callable[[StreamTable, int], None] | None = None,
) -> StreamTable:
    """Process all available readings; returns the table of ``totals`` per ``keys`` and minute.

    Keys come with their types, totals with their type and aggregate.
    ``after`` runs at the end of each micro-batch.
    """
    rows = read_stream(spark, base_dir, "server_metrics", max_files_per_trigger)
    if metric is not None:
        rows = rows.where(F.col("metric") == F.lit(metric))
    readings = StreamTable(
        spark, f"{out}/readings", "metric string, fleet string, instance_id string, ts timestamp, value double, arrived bigint, hour bigint, day bigint", ("instance_id", "metric", "ts"), "day"
    )
    types = {**keys, "period_start": "timestamp", **{name: kind for name, (kind, _) in totals.items()}, "day": "bigint"}
    by = [*keys, "period_start", "day"]
    periods = StreamTable(spark, f"{out}/periods", ", ".join(f"{name} {kind}" for name, kind in types.items()), (*keys, "period_start"), "day")

    def count(batch: DataFrame, batch_id: int) -> None:
        new = batch.where("value IS NOT NULL").dropDuplicates(["instance_id", "metric", "ts"]).withColumn("hour", _hour("ts"))
        new = new.withColumns({"day": F.floor(F.col("hour") / 24), "arrived": F.lit(batch_id).cast("bigint")}).persist()
        hours = new.select("day", "hour").distinct().collect()
        same_hours = F.col("day").isin({r.day for r in hours}) & F.col("hour").isin({r.hour for r in hours})
        stored = readings.rows(same_hours, before=batch_id, adding=new).withColumn("period_start", metrics.period_start())
        readings.add(_by_day(new), batch_id)
        counted = stored.dropna(subset=by).groupBy(*by).agg(*[total.alias(name) for name, (_, total) in totals.items()], F.max("arrived").alias("arrived"))
        periods.add(_by_day(counted.where(F.col("arrived") == batch_id)), batch_id)
        if after:
            after(periods, batch_id)
        new.unpersist()

    run_available(rows.writeStream.foreachBatch(count), f"{out}/_checkpoints/periods")
    return periods


def stream_period_stats(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Per (metric, fleet, minute): readings, total and average, kept in a keyed table."""
    out = job_folder(spark, "stream_period_stats", out_dir)
    totals = {"readings": ("bigint", F.count(F.lit(1))), "total": ("double", F.sum("value"))}
    stored = _kept_totals(spark, base_dir, out, None, {"metric": "string", "fleet": "string"}, totals, max_files_per_trigger).rows()
    return stored.drop("day").withColumn("average", F.col("total") / F.col("readings"))


def stream_fleet_throughput(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Per (fleet, minute) request-rate totals; the first period over target is marked on read.

    The table holds one total per instance and minute, so instances are
    counted without keeping a fleet's names in one row.
    """
    out = job_folder(spark, "stream_fleet_throughput", out_dir)
    keys, totals = {"fleet": "string", "instance_id": "string"}, {"rps": ("double", F.sum("value"))}
    stored = _kept_totals(spark, base_dir, out, metrics.RPS, keys, totals, max_files_per_trigger).rows()
    return metrics.mark_first_over(
        stored.groupBy("fleet", "period_start").agg(F.sum("rps").alias("total_rps"), F.count("instance_id").alias("instances"))
    )


def stream_cpu_alarms(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                      max_files_per_trigger: int | None = None, delay: dt.timedelta = ALARM_DELAY) -> DataFrame:
    """CPU alarms over the period averages, each written once to ``<out_dir>/alarms`` when its periods are final.

    A period is final when readings ``delay`` later than it have arrived.  A
    reading that comes later still changes the stored averages, but no alarm:
    what was sent isn't sent again or taken back.  A short ``delay`` gives
    early alarms, a long one counts late readings.

    Returns the written alarms and, for periods that aren't final yet, those
    that would hold if nothing more came.
    """
    out = job_folder(spark, "stream_cpu_alarms", out_dir)
    alarms = StreamTable(
        spark, f"{out}/alarms", "fleet string, period_start timestamp, alarm string, signal int, avg_cpu double", ("fleet", "period_start", "alarm")
    )
    # the newest period so far, and up to where periods are final
    progress = StreamTable(spark, f"{out}/progress", "job string, newest timestamp, final timestamp", ("job",))
    run = dt.timedelta(minutes=max(metrics.HIGH_RUN, metrics.LOW_RUN) - 1)

    def between(periods: StreamTable, start: dt.datetime | None, end: dt.datetime | None) -> DataFrame:
        """Alarms of the periods from ``start`` on and before ``end``."""
        when = F.col("period_start")
        within = F.lit(True) if end is None else when < F.lit(end)
        read = within if start is None else within & (when >= F.lit(start - run)) & (F.col("day") >= int((start - run).timestamp()) // 86400)
        found = metrics.threshold_alarms(periods.rows(read).select("fleet", "period_start", (F.col("total") / F.col("readings")).alias("avg_cpu")))
        return found if start is None else found.where(when >= F.lit(start))

    def known(before: int | None = None) -> tuple[dt.datetime | None, dt.datetime | None]:
        row = progress.rows(before=before).select(F.unix_seconds("newest"), F.unix_seconds("final")).first() or (None, None)
        return tuple(None if s is None else dt.datetime.fromtimestamp(s, dt.timezone.utc) for s in row)

    def send(periods: StreamTable, batch_id: int) -> None:
        newest, final = known(before=batch_id)
        arrived = periods.batch(batch_id).agg(F.max(F.unix_seconds("period_start"))).first()[0]
        if arrived is not None:
            arrived = dt.datetime.fromtimestamp(arrived, dt.timezone.utc)
            newest = arrived if newest is None else max(newest, arrived)
        until = final if newest is None else max(newest - delay, final or newest - delay)
        if until is not None:
            alarms.add(between(periods, final, until), batch_id)
        # built of literals, as a row from Python would start Python workers for each micro-batch
        row = {"job": F.lit("alarms"), "newest": F.lit(newest).cast("timestamp"), "final": F.lit(until).cast("timestamp")}
        progress.add(spark.range(0, 1, numPartitions=1).withColumns(row), batch_id)

    totals = {"total": ("double", F.sum("value")), "readings": ("bigint", F.count(F.lit(1)))}
    periods = _kept_totals(spark, base_dir, out, metrics.CPU, {"fleet": "string"}, totals, max_files_per_trigger, send)
    return alarms.rows().unionByName(between(periods, known()[1], None))


def stream_instance_health(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Instance health states kept in a keyed table, with late readings placed by time.

    Each micro-batch adds its readings to a table, then recomputes the states
    of each affected instance from its earliest new reading onward, seeded
    with the readings and states just before it.  Only days from the earliest
    new reading onward are read; what lies before comes from a small table of
    each instance's last readings of each day.
    """
    out = job_folder(spark, "stream_instance_health", out_dir)
    lookback = max(metrics.HEALTHY_RUN, metrics.UNHEALTHY_RUN) - 1
    key, checked = ("instance_id", "ts"), "instance_id string, ts timestamp, value double"
    readings = StreamTable(spark, f"{out}/readings", f"{checked}, day date", key, "day")
    states = StreamTable(spark, f"{out}/states", f"{checked}, state string, day date", key, "day")
    last = StreamTable(
        spark, f"{out}/last", "instance_id string, day date, last array<struct<ts:timestamp,value:double,state:string>>", ("instance_id", "day")
    )
    rows = read_stream(spark, base_dir, "server_metrics", max_files_per_trigger).where(
        (F.col("metric") == F.lit(metrics.STATUS)) & F.col("value").isNotNull()
    ).select("instance_id", "ts", "value")

    def recompute(batch: DataFrame, batch_id: int) -> None:
        new = batch.dropDuplicates(["instance_id", "ts"]).withColumn("day", F.to_date("ts")).persist()
        readings.add(new, batch_id)
        first_day = new.agg(F.min("day")).first()[0]
        since = F.col("day") >= F.lit(first_day)
        start = new.groupBy("instance_id").agg(F.min("ts").alias("_t0"))
        redo = readings.rows(since).join(start, "instance_id").where(F.col("ts") >= F.col("_t0"))
        same_days = states.rows(since).join(start, "instance_id").where(F.col("ts") < F.col("_t0"))
        seed = ["instance_id", "ts", "value", "state"]
        earlier_days = last.rows(F.col("day") < F.lit(first_day)).join(start, "instance_id").select("instance_id", F.explode("last").alias("_l")).select("instance_id", "_l.*")
        before = top_k_per_group(same_days.select(*seed).unionByName(earlier_days.select(*seed)), ["instance_id"], [F.desc("ts")], lookback)
        found = metrics.health_states(redo.select("instance_id", "ts", "value"), seeds=before)
        found = found.join(redo.select("instance_id", "ts", "value", "day"), list(key))
        states.add(found, batch_id)
        ends = states.rows(since).join(start, "instance_id", "left_semi")
        ends = top_k_per_group(ends, ["instance_id", "day"], [F.desc("ts")], lookback)
        last.add(ends.groupBy("instance_id", "day").agg(F.collect_list(F.struct("ts", "value", "state")).alias("last")), batch_id)
        new.unpersist()

    run_available(rows.writeStream.foreachBatch(recompute), f"{out}/_checkpoints/readings")
    return states.rows().select("instance_id", "ts", "state")
