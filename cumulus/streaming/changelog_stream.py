"""The key-value operation log on a stream: latest values and resolved reads.

Rows may arrive out of ``seq`` order.  Both jobs keep keyed tables to which
each micro-batch only adds, so a stop and restart changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from cumulus.plans.changelog import latest_values, resolve_reads
from cumulus.streaming.runner import job_folder, read_stream, run_available
from cumulus.streaming.sinks import StreamTable


def _valid_ops(spark: SparkSession, base_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    ops = read_stream(spark, base_dir, "kv_ops", max_files_per_trigger)
    return ops.where(F.col("op").isin("put", "get")).select("seq", "ts", "k", "op", "v")


def stream_kv_latest_values(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Each key's latest put; a micro-batch adds its own, and the largest seq counts."""
    out = job_folder(spark, "stream_kv_latest_values", out_dir)
    table = StreamTable(spark, f"{out}/latest", "k string, v string, seq bigint", ("k",), newest="seq")

    def add(batch: DataFrame, batch_id: int) -> None:
        table.add(latest_values(batch), batch_id)

    run_available(_valid_ops(spark, base_dir, max_files_per_trigger).writeStream.foreachBatch(add),
                  f"{out}/_checkpoints/latest")
    return table.rows()


def stream_kv_resolve_reads(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Resolve gets in seq order per key, re-resolving a key's later gets when an earlier op arrives late.

    Each micro-batch adds its operations to an operation table.  For every
    key it touches, the gets from its smallest new seq onward are resolved
    again, seeded with the last stored put before that seq, and become the
    newest version of those reads.

    All tables are stored by the day of the operation.  ``seq`` rises with
    ``ts``, so re-resolution reads only the days from the batch's earliest
    operation onward.  A key's seed (its last put before the re-resolved
    range) is either among those days or in a small table of each key's last
    put per day, so no micro-batch reads the whole history.
    """
    out = job_folder(spark, "stream_kv_resolve_reads", out_dir)
    cols = ["seq", "ts", "k", "op", "v"]
    ops_schema = "seq bigint, ts timestamp, k string, op string, v string, day date"
    ops_table = StreamTable(spark, f"{out}/ops", ops_schema, ("seq",), "day")
    reads_table = StreamTable(spark, f"{out}/reads", "seq bigint, k string, v string, day date", ("seq",), "day")
    day_puts_table = StreamTable(spark, f"{out}/day_puts", ops_schema, ("k", "day"), "day", newest="seq")

    def resolve(batch: DataFrame, batch_id: int) -> None:
        new = batch.dropDuplicates(["seq"]).withColumn("day", F.to_date("ts")).persist()
        ops_table.add(new, batch_id)
        day_puts = (
            new.where(F.col("op") == "put")
            .groupBy("k", "day")
            .agg(F.max_by(F.struct(*cols), "seq").alias("_p"))
            .select("_p.*", "day")
        )
        day_puts_table.add(day_puts, batch_id)
        start = new.groupBy("k").agg(F.min("seq").alias("_s0"), F.min_by("day", "seq").alias("_d0"))
        first_day = new.agg(F.min("day")).first()[0]
        recent = ops_table.rows(None if first_day is None else (F.col("day") >= F.lit(first_day)) | F.col("day").isNull())
        redo = recent.join(start, "k").where(F.col("seq") >= F.col("_s0"))
        # puts before the range: earlier days from the per-day table, the rest from the recent days
        earlier_days = day_puts_table.rows().join(start, "k").where((F.col("day") < F.col("_d0")) & (F.col("seq") < F.col("_s0")))
        same_days = recent.where(F.col("op") == "put").join(start, "k").where(F.col("seq") < F.col("_s0"))
        seed = (
            earlier_days.select(*cols, "day")
            .unionByName(same_days.select(*cols, "day"))
            .groupBy("k")
            .agg(F.max_by(F.struct(*cols, "day"), "seq").alias("_p"))
            .select("_p.*")
        )
        reads_table.add(resolve_reads(redo.select(*cols, "day").unionByName(seed), keep=("day",)), batch_id)
        new.unpersist()

    run_available(_valid_ops(spark, base_dir, max_files_per_trigger).writeStream.foreachBatch(resolve),
                  f"{out}/_checkpoints/ops")
    return reads_table.rows().select("seq", "k", "v")
