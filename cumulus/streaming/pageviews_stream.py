"""Page-view logs on a stream: parsing with quarantine, a maintained daily-views table and per-file rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from cumulus.operators.ranking import rank_within
from cumulus.plans import pageviews
from cumulus.streaming.runner import job_folder, read_stream, run_available
from cumulus.streaming.sinks import StreamTable, read_table_or_empty


def stream_page_log_parse(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parse page-log lines as they arrive into a typed table partitioned by day and a quarantine table.

    Each micro-batch is parsed and written in one pass, which keeps no parsed
    rows in memory, into the ``status`` folders of both tables.  Below these
    and the day it has its own ``batch`` folders, with dynamic partition
    overwrite.  So a micro-batch replayed after a restart replaces exactly
    what it wrote before: nothing is lost or duplicated.  Returns the typed table.
    """
    out = job_folder(spark, "stream_page_log_parse", out_dir)
    lines = read_stream(spark, base_dir, "page_log", max_files_per_trigger)
    rows = pageviews.sorted_out(lines)

    def write_both(batch: DataFrame, batch_id: int) -> None:
        parts = batch.withColumn("batch", F.lit(batch_id)).write.partitionBy("status", "day", "batch")
        parts.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(f"{out}/lines")

    run_available(rows.writeStream.foreachBatch(write_both), f"{out}/_checkpoints/parse")
    schema = "status string, log_file string, day date, project string, title string, views bigint, bytes bigint"
    return read_table_or_empty(spark, f"{out}/lines", schema).where("status = 'typed'").select(*pageviews.TYPED_COLUMNS)


def stream_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rejected lines written by ``stream_page_log_parse`` into ``out_dir``."""
    stored = read_table_or_empty(spark, f"{out_dir}/lines", "status string, log_file string, line string, reason string")
    return stored.where("status = 'quarantine'").select(*pageviews.QUARANTINE_COLUMNS)


def stream_daily_article_views(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep ``(title, day, views)`` up to date as page-log rows arrive, late files included.

    The running sums live in the checkpointed state store; each micro-batch
    emits the new totals of the (title, day) keys it changed, as the newest
    rows of a table stored by day.  Because
    the emitted values are totals, not increments, replaying a micro-batch
    after a restart cannot double-count.
    """
    out = job_folder(spark, "stream_daily_article_views", out_dir)
    table = StreamTable(spark, f"{out}/daily", "title string, day date, views bigint", ("title", "day"), "day")
    lines = read_stream(spark, base_dir, "page_log", max_files_per_trigger)
    totals = pageviews.daily_views(pageviews.monthly_articles(lines))

    run_available(totals.writeStream.outputMode("update").foreachBatch(table.add), f"{out}/_checkpoints/daily")
    return table.rows()


def stream_hourly_article_ranking(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep each hourly file's ranked article list current as its lines arrive.

    A file's lines may arrive over several micro-batches.  Each micro-batch
    adds its kept lines (one per distinct stripped line of a file) to a table
    stored by the file's day and ranks the files again that it touched.
    Returns ``(log_file, title, views, pos)`` like the batch ranking.
    """
    out = job_folder(spark, "stream_hourly_article_ranking", out_dir)
    line, key = "log_file string, stripped string, title string, views bigint, day date", ("log_file", "stripped")
    lines = StreamTable(spark, f"{out}/lines", line, key, "day")
    ranking = StreamTable(spark, f"{out}/ranking", f"{line}, pos bigint", key, "day")
    kept = pageviews.hourly_rows(read_stream(spark, base_dir, "page_log", max_files_per_trigger)).where("kept")
    kept = kept.select("log_file", "stripped", "title", "views", "day")

    def rank(batch: DataFrame, batch_id: int) -> None:
        new = batch.dropDuplicates(["log_file", "stripped"]).persist()
        lines.add(new, batch_id)
        # at most one row for each day of the files that arrived
        days = [r[0] for r in new.select("day").distinct().collect()]
        touched = F.col("day").isin([d for d in days if d is not None]) | F.lit(None in days) & F.col("day").isNull()
        stored = lines.rows(touched).join(new.select("log_file").distinct(), "log_file", "left_semi")
        ranking.add(rank_within(stored, ["log_file"], ["views", "title", "stripped"], rank_col="pos"), batch_id)
        new.unpersist()

    run_available(kept.writeStream.foreachBatch(rank), f"{out}/_checkpoints/lines")
    return ranking.rows().select("log_file", "title", "views", "pos")
