"""Key-value operation log: latest values, resolved reads and snapshots.

``kv_ops`` holds puts and gets with a unique ``seq`` giving their order;
rows may be stored out of order.  Only ops spelled exactly ``put`` or
``get`` count.  A get reads the value of the latest put on its key with a
smaller ``seq`` (NULL before any put); empty strings are values.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from cumulus.operators.sequences import last_non_null
from cumulus.session import work_path
from cumulus.sources.tables import read_table
from cumulus.streaming.sinks import StreamTable

SNAPSHOT_AT = dt.datetime(2024, 11, 15, 0, 0, 0, tzinfo=dt.timezone.utc)
SEQ_BUCKET = 1 << 16
REPLICA_LAGS = (1, 60, 3600, 86400)


def operations(spark: SparkSession, base_dir: str) -> DataFrame:
    ops = read_table(spark, base_dir, "kv_ops")
    return ops.where(F.col("op").isin("put", "get"))


def latest_values(ops: DataFrame) -> DataFrame:
    """``(k, v, seq)`` of each key's put with the largest seq.

    A partial aggregate: every task keeps one candidate per key, so a hot
    key is reduced map-side.
    """
    puts = ops.where(F.col("op") == "put")
    best = puts.groupBy("k").agg(F.max_by(F.struct("v", "seq"), "seq").alias("_b"))
    return best.select("k", F.col("_b.v").alias("v"), F.col("_b.seq").alias("seq"))


def kv_latest_values(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each key's current value, merged into the keyed table in ``out_dir``.

    Values of earlier runs stay unless the log has a later put on their key.
    """
    out = out_dir or work_path(spark, "kv_latest_values")
    table = StreamTable(spark, out, "k string, v string, seq bigint", ("k",), newest="seq")
    table.add(latest_values(operations(spark, base_dir)), table.next_batch())
    return table.rows()


def kv_daily_merge(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge each UTC day's puts into a table of current values in ``out_dir``; returns what each day changed.

    A day's latest put of a key is inserted, replaces the stored value if its
    ``seq`` is larger, or is dropped.  Each day is one batch of the table.
    """
    out = out_dir or work_path(spark, "kv_daily_merge")
    day = F.date_from_unix_date(F.floor(F.unix_seconds("ts") / 86400).cast("int"))
    puts = read_table(spark, base_dir, "kv_ops").where("op = 'put'").withColumn("day", day)
    merged = puts.groupBy("k", "day").agg(F.max_by(F.struct("v", "seq"), "seq").alias("_b")).select("k", "day", "_b.*")
    table = StreamTable(spark, out, "k string, v string, seq bigint, day date", ("k",), newest="seq")
    table.add_batches(merged, F.unix_date("day"))
    # one row per key and day
    earlier = Window.partitionBy("k").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    steps = table.batches().select("day", "seq", F.max("seq").over(earlier).alias("stored"))
    days = steps.groupBy("day").agg(F.count_if(F.col("stored").isNull()).alias("inserted"), F.count_if(F.col("seq") > F.col("stored")).alias("updated"))
    return days.withColumn("total_keys", F.sum("inserted").over(Window.orderBy("day")))


def kv_snapshot_as_of(spark: SparkSession, base_dir: str, at: dt.datetime = SNAPSHOT_AT) -> DataFrame:
    """Each key's value as of ``at``: the largest-seq put with ``ts <= at``."""
    ops = operations(spark, base_dir).where(F.col("ts") <= F.lit(at))
    return latest_values(ops)


def resolve_reads(ops: DataFrame, seq_bucket: int = SEQ_BUCKET, keep: tuple[str, ...] = ()) -> DataFrame:
    """``(seq, k, v)`` for every get: the value of the latest earlier put on its key.

    Each key's operations are cut into ranges of ``seq_bucket`` sequence
    numbers; the last put of earlier ranges is carried in, so a key with a
    large share of all operations is still spread over many tasks.  Columns
    named in ``keep`` are carried through after ``v``.
    """
    marked = ops.select(
        "seq", "k", "op", *keep,
        F.when(F.col("op") == "put", F.struct(F.col("v").alias("v"))).alias("_put"),
        F.floor(F.col("seq") / F.lit(seq_bucket)).alias("_bucket"),
    )
    resolved = last_non_null(marked, ["k"], ["seq"], "_bucket", "_put", "_seen", include_current=False)
    return resolved.where(F.col("op") == "get").select("seq", "k", F.col("_seen.v").alias("v"), *keep)


def kv_resolve_reads(spark: SparkSession, base_dir: str) -> DataFrame:
    return resolve_reads(operations(spark, base_dir))


def kv_stale_reads(spark: SparkSession, base_dir: str, lags: tuple[int, ...] = REPLICA_LAGS) -> DataFrame:
    """Per key and replication lag in seconds, how many gets a replica would answer with an outdated value.

    A replica applies a put ``lag_seconds`` after its time.  A get is stale
    there if the put that it should return isn't applied yet; a get before
    any put never is.
    """
    written = F.when(F.col("op") == "put", F.col("ts"))
    ops = operations(spark, base_dir).select("seq", "k", "op", "ts", written.alias("_put_at"), F.floor(F.col("seq") / SEQ_BUCKET).alias("_bucket"))
    reads = last_non_null(ops, ["k"], ["seq"], "_bucket", "_put_at", "written", include_current=False).where("op = 'get'")
    age = F.unix_micros("ts") - F.unix_micros("written")
    stale = [F.count_if(age < lag * 1_000_000).alias(f"_{lag}") for lag in lags]
    per_key = reads.groupBy("k").agg(F.count(F.lit(1)).alias("gets"), *stale)
    by_lag = F.array(*[F.struct(F.lit(lag).alias("lag_seconds"), "gets", F.col(f"_{lag}").alias("stale")) for lag in lags])
    return per_key.select("k", F.inline(by_lag))
