"""Streams over several out-of-order micro-batches and a restart give the batch result."""

import datetime as dt
import os
from functools import partial

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cumulus.plans import changelog, lookups, metrics, pageviews
from cumulus.streaming import changelog_stream, metrics_stream, pageviews_stream, requests_stream, sinks
from tests.oracle import normalise
from tests.tables import SCHEMAS

PARTS = 3

CASES = {
    "page_log": [
        (pageviews_stream.stream_page_log_parse, lambda s, b: pageviews.page_log_parse_frames(s, b)[0]),
        (pageviews_stream.stream_daily_article_views, pageviews.daily_article_views_frame),
        (pageviews_stream.stream_hourly_article_ranking, pageviews.hourly_article_ranking),
    ],
    "api_requests": [(requests_stream.stream_request_rate_by_route, lookups.request_rate_by_route)],
    "kv_ops": [
        (changelog_stream.stream_kv_latest_values, changelog.kv_latest_values),
        (changelog_stream.stream_kv_resolve_reads, changelog.kv_resolve_reads),
    ],
    "server_metrics": [
        (metrics_stream.stream_period_stats, None),
        (partial(metrics_stream.stream_cpu_alarms, delay=dt.timedelta(days=40)), metrics.cpu_threshold_alarms),
        (metrics_stream.stream_fleet_throughput, metrics.fleet_throughput_rollup),
        (metrics_stream.stream_instance_health, metrics.instance_health_state),
    ],
}


def _split(source: str, folder: str, parts: int) -> list[str]:
    """Write the rows of one table as ``parts`` files whose rows are scattered in time."""
    table = pq.read_table(source)
    order = np.random.default_rng(7).permutation(table.num_rows)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.take(order[i::parts]), path)
        paths.append(path)
    return paths


def _rows(df):
    return sorted((tuple(normalise(v) for v in r) for r in df.collect()), key=repr)


def _period_stats_batch(spark, base):
    clean = metrics.readings(spark, base)
    return clean.groupBy("metric", "fleet", metrics.period_start().alias("period_start")).agg(
        F.count(F.lit(1)).alias("readings"), F.sum("value").alias("total"), F.avg("value").alias("average")
    )


def _stop_in_last_batch(job_dir):
    """Leave the job as if it had stopped while its last micro-batch replaced its files.

    The newest commit marker of the checkpoint goes, and so does a part of
    what that micro-batch stored.  The next run has to replay it.
    """
    checkpoints = os.path.join(job_dir, "_checkpoints")
    for name in os.listdir(checkpoints):
        commits = os.path.join(checkpoints, name, "commits")
        last = max(int(f) for f in os.listdir(commits) if f.isdigit())
        for marker in (str(last), f".{last}.crc"):
            if os.path.exists(os.path.join(commits, marker)):
                os.remove(os.path.join(commits, marker))
    lost = 0
    for folder, _, files in os.walk(job_dir):
        if f"batch={last}" in folder.split(os.sep) and "_checkpoints" not in folder:
            for file in [f for f in sorted(files) if f.endswith(".parquet")][::2]:
                os.remove(os.path.join(folder, file))
                lost += 1
    assert lost


@pytest.mark.parametrize(
    "table,index", [(t, i) for t, jobs in CASES.items() for i in range(len(jobs))],
)
@pytest.mark.parametrize("merge_every", [2, 50])
def test_stream_matches_batch_after_a_stop_and_restart(spark, sf0001, scratch, monkeypatch, table, index, merge_every):
    monkeypatch.setattr(sinks, "MERGE_EVERY", merge_every)
    stream_job, batch_job = CASES[table][index]
    staging = os.path.join(scratch, "staging")
    base = os.path.join(scratch, "data")
    table_dir = os.path.join(base, f"{table}.parquet")
    os.makedirs(staging)
    os.makedirs(table_dir)
    files = _split(os.path.join(sf0001, f"{table}.parquet"), staging, PARTS)
    out = os.path.join(scratch, "job")

    for path in files[:2]:
        os.link(path, os.path.join(table_dir, os.path.basename(path)))
    stream_job(spark, base, out_dir=out, max_files_per_trigger=1)
    _stop_in_last_batch(out)
    for path in files[2:]:
        os.link(path, os.path.join(table_dir, os.path.basename(path)))
    result = stream_job(spark, base, out_dir=out, max_files_per_trigger=1)

    expected = (batch_job or _period_stats_batch)(spark, sf0001)
    assert result.columns == expected.columns
    assert _rows(result) == _rows(expected)


def test_alarms_are_written_once_when_their_periods_are_final(spark, scratch):
    """Three files in the order of time, with one reading an hour late and one far too late."""
    start = dt.datetime(2024, 11, 1, 10, tzinfo=dt.timezone.utc)
    minute = lambda n: start + dt.timedelta(minutes=n)
    row = lambda n, value, instance="i1": ("CPUUtilization", "web", instance, minute(n), value)
    files = [
        [row(n, 95.0) for n in range(0, 5)] + [row(3, 95.0)] * 3,
        [row(n, 80.0) for n in range(60, 70)] + [row(5, 93.0)],
        [row(n, 50.0) for n in range(300, 304)] + [row(6, 99.0), row(62, 0.0, "i2")],
    ]
    base, out = os.path.join(scratch, "data"), os.path.join(scratch, "job")
    written = []
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, SCHEMAS["server_metrics"]).coalesce(1).write.mode("append").parquet(os.path.join(base, "server_metrics.parquet"))
        shown = metrics_stream.stream_cpu_alarms(spark, base, out_dir=out, delay=dt.timedelta(hours=1)).collect()
        stored = spark.read.parquet(os.path.join(out, "alarms")).where("not whole").selectExpr("batch", "unix_seconds(period_start) AS at", "alarm").collect()
        written.append(sorted((r.batch, (r.at - start.timestamp()) // 60, r.alarm) for r in stored))
        open_until_now = [int((r.period_start.replace(tzinfo=dt.timezone.utc) - start).total_seconds() // 60) for r in shown]
        assert len(open_until_now) == len(set(open_until_now))
    high = lambda batch, *minutes: [(batch, n, "high") for n in minutes]
    # minute 69 has arrived, so minutes before 9 are final
    assert written[0] == []
    assert written[1] == high(1, 2, 3, 4, 5)
    # minute 6 came too late for an alarm; the late zero makes a low average, but of one minute only
    assert written[2] == high(1, 2, 3, 4, 5)
    assert [(r.alarm, r.avg_cpu) for r in shown if r.alarm == "low"] == [("low", 50.0)] * 3


def test_readings_of_many_hours_are_stored_in_one_file_a_day(spark, scratch):
    start = dt.datetime(2024, 11, 1, tzinfo=dt.timezone.utc)
    rows = [("CPUUtilization", "web", f"i{i}", start + dt.timedelta(hours=h), 50.0) for i in range(20) for h in range(72)]
    base, out = os.path.join(scratch, "data"), os.path.join(scratch, "job")
    spark.createDataFrame(rows, SCHEMAS["server_metrics"]).write.parquet(os.path.join(base, "server_metrics.parquet"))
    assert metrics_stream.stream_period_stats(spark, base, out_dir=out).count() == 72
    for table in ("readings", "periods"):
        assert len(spark.read.parquet(os.path.join(out, table)).inputFiles()) == 3


def test_readings_without_a_name_or_time_over_two_batches(spark, scratch):
    """No metric, fleet or time: in no period.  No instance: counted, and a later copy replaces it like any other."""
    at = dt.datetime(2024, 11, 1, 10, tzinfo=dt.timezone.utc)
    rps = "RequestsPerSecond"
    first = [(None, "web", "i1", at, 1.0), (rps, None, "i2", at, 1.0), (rps, "web", "i3", None, 1.0), (rps, "web", None, at, 5.0), (rps, "web", "i4", at, None), (rps, "web", "i5", at, 7.0)]
    second = [(rps, "web", None, at, 5.0), (rps, "web", "i6", at, 2.0), (rps, None, "i2", at, 1.0)]
    base = os.path.join(scratch, "data")
    stats, throughput = os.path.join(scratch, "stats"), os.path.join(scratch, "throughput")
    for rows, counts, rates in ((first, (2, 12.0), (7.0, 1)), (second, (3, 14.0), (9.0, 2))):
        spark.createDataFrame(rows, SCHEMAS["server_metrics"]).coalesce(1).write.mode("append").parquet(os.path.join(base, "server_metrics.parquet"))
        found = metrics_stream.stream_period_stats(spark, base, out_dir=stats)
        assert [(r.metric, r.fleet, r.readings, r.total) for r in found.collect()] == [(rps, "web", *counts)]
        found = metrics_stream.stream_fleet_throughput(spark, base, out_dir=throughput)
        assert [(r.fleet, r.total_rps, r.instances) for r in found.collect()] == [("web", *rates)]


def test_rows_of_a_batch_count_before_they_are_stored(spark, scratch):
    table = sinks.StreamTable(spark, os.path.join(scratch, "values"), "k string, v bigint", ("k",))
    new = spark.createDataFrame([("a", 1), ("b", 1)], "k string, v bigint").repartition("k")
    first = table.rows(before=0, adding=new)
    assert _rows(first) == [("a", 1), ("b", 1)]
    # nothing is stored yet, so the rows are taken as they are dealt out
    assert first._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1].count("Exchange") == 1
    table.add(new, 0)
    newer = spark.createDataFrame([("b", 2), ("c", 2)], "k string, v bigint")
    assert _rows(table.rows(before=1, adding=newer)) == [("a", 1), ("b", 2), ("c", 2)]
    assert _rows(table.rows(F.col("v") > 1, before=1, adding=newer)) == [("b", 2), ("c", 2)]


def test_alarm_progress_is_stored_without_python_workers(spark, scratch, monkeypatch):
    plans, add = [], sinks.StreamTable.add

    def noted(table, updates, batch):
        if table.path.endswith("/progress"):
            plans.append(updates._jdf.queryExecution().executedPlan().toString())
        add(table, updates, batch)

    monkeypatch.setattr(sinks.StreamTable, "add", noted)
    rows = [("CPUUtilization", "web", "i1", dt.datetime(2024, 11, 1, 10, tzinfo=dt.timezone.utc), 95.0)]
    base = os.path.join(scratch, "data")
    spark.createDataFrame(rows, SCHEMAS["server_metrics"]).write.parquet(os.path.join(base, "server_metrics.parquet"))
    metrics_stream.stream_cpu_alarms(spark, base, out_dir=os.path.join(scratch, "job"))
    # rows that come from Python are planned as an existing RDD
    assert len(plans) == 1 and "ExistingRDD" not in plans[0]
