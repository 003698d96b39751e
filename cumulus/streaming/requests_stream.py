"""Front-end request rates maintained on the access-log stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from cumulus.streaming.runner import job_folder, read_stream, run_available
from cumulus.streaming.sinks import StreamTable


def stream_request_rate_by_route(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Requests per exact route and UTC minute, kept in a keyed table stored by day.

    Counts are stateful update-mode aggregates: each micro-batch emits the
    current totals of the minutes it changed, so a replayed micro-batch
    writes the same totals instead of adding them twice.
    """
    out = job_folder(spark, "stream_request_rate_by_route", out_dir)
    table = StreamTable(spark, f"{out}/rates", "route string, minute_start timestamp, requests bigint, day date", ("route", "minute_start"), "day")
    reqs = read_stream(spark, base_dir, "api_requests", max_files_per_trigger)
    per = reqs.groupBy("route", F.date_trunc("minute", "ts").alias("minute_start")).agg(
        F.count(F.lit(1)).alias("requests")
    )

    def add(batch: DataFrame, batch_id: int) -> None:
        table.add(batch.withColumn("day", F.to_date("minute_start")), batch_id)

    run_available(per.writeStream.outputMode("update").foreachBatch(add), f"{out}/_checkpoints/rates")
    return table.rows().drop("day")
