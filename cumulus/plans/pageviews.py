"""Page-view log jobs: parsing, the monthly popular-articles report and the hourly questions.

Input is the ``page_log`` table: one row per raw line with the name of the
hourly file it came from.  Two cleaning presets exist (see
``cumulus.functions.pagecounts``):

* monthly: exactly four fields, a title with a non-blank character, integer
  views, a date in the file name, and the article rule without bare-title
  matching; repeated lines all count;
* hourly: three or more fields, a non-empty title, integer views, the article
  rule with bare-title matching, and identical stripped lines of one file
  counted once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from cumulus.functions import pagecounts as pc
from cumulus.operators.heavy_hitters import frequent_items
from cumulus.operators.ranking import rank_within, top_k_per_group
from cumulus.session import work_path
from cumulus.sources.tables import read_table
from cumulus.sources import writers

MONTH_START = dt.date(2024, 11, 1)
MONTH_DAYS = 30
POPULAR_THRESHOLD = 100_000
HOURLY_HIGH_VIEWS = 10_000
FILM_MARKER = "(film)"
WEEK = 7
TRENDING = 10


# ---------------------------------------------------------------- building blocks

def parsed_log(page_log: DataFrame) -> DataFrame:
    """Raw lines with their parsed fields and file date."""
    return pc.parse_lines(page_log)


def with_reject_reason(parsed: DataFrame) -> DataFrame:
    return parsed.withColumn("reason", pc.monthly_reject_reason())


def monthly_articles(page_log: DataFrame, start: dt.date = MONTH_START, days: int = MONTH_DAYS) -> DataFrame:
    """Cleaned article rows ``(title, day, views)`` of the monthly preset inside the window."""
    end = start + dt.timedelta(days=days - 1)
    parsed = parsed_log(page_log)
    return parsed.where(
        pc.monthly_reject_reason().isNull()
        & pc.is_article(F.col("project"), F.col("title"), match_bare=False)
        & F.col("day").between(F.lit(start), F.lit(end))
    ).select("title", "day", "views")


def hourly_rows(page_log: DataFrame) -> DataFrame:
    """Parsed rows with ``kept``: true for a row the hourly preset keeps."""
    parsed = parsed_log(page_log)
    kept = pc.is_hourly_valid() & pc.is_article(F.col("project"), F.col("title"), match_bare=True)
    return parsed.withColumn("kept", F.coalesce(kept, F.lit(False)))


def hourly_articles(page_log: DataFrame) -> DataFrame:
    """Kept hourly rows ``(log_file, stripped, title, views)``, one per distinct stripped line of a file."""
    return (
        hourly_rows(page_log)
        .where("kept")
        .select("log_file", "stripped", "title", "views")
        .dropDuplicates(["log_file", "stripped"])
    )


def daily_views(articles: DataFrame) -> DataFrame:
    """Sum article rows into ``(title, day, views)``."""
    return articles.groupBy("title", "day").agg(F.sum("views").alias("views"))


def dense_series(articles: DataFrame, start: dt.date, days: int, threshold: int | None) -> DataFrame:
    """Per title: ``total`` and a zero-filled ``series`` of ``days`` (day, views) entries.

    Titles whose total is not strictly above ``threshold`` are dropped.  Each
    day is a conditional sum, so titles are grouped once and every task sums
    its own rows before the shuffle.
    """
    calendar = [start + dt.timedelta(days=i) for i in range(days)]
    sums = [F.coalesce(F.sum(F.when(F.col("day") == F.lit(day), F.col("views"))), F.lit(0).cast("bigint")).alias(f"_{i}") for i, day in enumerate(calendar)]
    per_title = articles.groupBy("title").agg(F.sum("views").alias("total"), *sums)
    if threshold is not None:
        per_title = per_title.where(F.col("total") > F.lit(threshold))
    series = F.array(*[F.struct(F.lit(day).alias("day"), F.col(f"_{i}").alias("views")) for i, day in enumerate(calendar)])
    return per_title.select("title", "total", series.alias("series"))


# ---------------------------------------------------------------- monthly queries

def page_log_parse_frames(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """(typed rows, quarantined rows) of the monthly validity rule."""
    checked = with_reject_reason(parsed_log(read_table(spark, base_dir, "page_log")))
    typed = checked.where(F.col("reason").isNull()).select(
        "log_file", "day", "project", "title", "views", "bytes"
    )
    quarantine = checked.where(F.col("reason").isNotNull()).select("log_file", "line", "reason")
    return typed, quarantine


TYPED_COLUMNS = ["log_file", "day", "project", "title", "views", "bytes"]
QUARANTINE_COLUMNS = ["log_file", "line", "reason"]


def sorted_out(page_log: DataFrame) -> DataFrame:
    """Parsed lines with their ``status``: ``typed`` ones have the typed columns, ``quarantine`` ones ``line`` and ``reason``."""
    checked = with_reject_reason(parsed_log(page_log))
    ok = F.col("reason").isNull()
    return checked.select(
        F.when(ok, F.lit("typed")).otherwise(F.lit("quarantine")).alias("status"),
        "log_file",
        *[F.when(ok, F.col(c)).alias(c) for c in TYPED_COLUMNS if c != "log_file"],
        *[F.when(~ok, F.col(c)).alias(c) for c in QUARANTINE_COLUMNS if c != "log_file"],
    )


def write_parsed_log(page_log: DataFrame, out: str) -> DataFrame:
    """Parse raw lines into typed rows and quarantined lines, written as one table in one pass.

    The table is partitioned by ``status`` (``typed`` or ``quarantine``) and,
    for typed rows, by ``day``; each line is parsed once and lands in exactly
    one side.  Returns the typed side as written; ``page_log_quarantine``
    reads the other.
    """
    rows = sorted_out(page_log)
    writers.write_partitioned(rows, out, "status", "day")
    stored = page_log.sparkSession.read.schema(rows.schema).parquet(out)
    return stored.where(F.col("status") == "typed").select(*TYPED_COLUMNS)


def page_log_parse(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The typed rows of the page log, parsed and written by ``write_parsed_log``."""
    return write_parsed_log(read_table(spark, base_dir, "page_log"), out_dir or work_path(spark, "page_log_parse"))


def page_log_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(log_file, line, reason)`` of the lines ``page_log_parse`` rejected into ``out_dir``."""
    schema = "status string, log_file string, line string, reason string"
    return spark.read.schema(schema).parquet(out_dir).where(F.col("status") == "quarantine").select(*QUARANTINE_COLUMNS)


def daily_article_views_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_views(monthly_articles(read_table(spark, base_dir, "page_log")))


def daily_article_views(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily views per cleaned article, written as a table partitioned by day."""
    out = out_dir or work_path(spark, "daily_article_views")
    daily = daily_article_views_frame(spark, base_dir)
    writers.write_partitioned(daily, out, "day")
    return writers.read_partitioned(spark, out, daily.schema)


def popular_articles(page_log: DataFrame) -> DataFrame:
    """Articles above 100,000 views in the 30 days from 2024-11-01, with zero-filled daily views.

    ``page_log`` may be the stored table or ``read_pagecount_files``.
    """
    return dense_series(monthly_articles(page_log), MONTH_START, MONTH_DAYS, POPULAR_THRESHOLD)


def monthly_popular_articles(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The popular articles of the month, written as a table and as a tab-separated report below ``out_dir``."""
    out = out_dir or work_path(spark, "monthly_popular_articles")
    popular = writers.written(popular_articles(read_table(spark, base_dir, "page_log")), f"{out}/table")
    write_monthly_report(popular, f"{out}/report")
    return popular


def write_monthly_report(popular: DataFrame, path: str) -> None:
    """Tab-separated report: total, title, then ``yyyyMMdd:views`` for each day."""
    cells = F.transform(
        "series", lambda e: F.concat(F.date_format(e["day"], "yyyyMMdd"), F.lit(":"), e["views"].cast("string"))
    )
    line = F.concat_ws("\t", F.col("total").cast("string"), F.col("title"), F.array_join(cells, "\t"))
    popular.select(line.alias("value")).write.mode("overwrite").text(path)


def trending_articles(spark: SparkSession, base_dir: str, top: int = TRENDING) -> DataFrame:
    """The ``top`` articles of each day whose views rose most above their average of the week before.

    Days without views count as 0 in the average.  The month's first week
    only serves as history.  Equal rises are ranked by title.
    """
    daily = daily_views(monthly_articles(read_table(spark, base_dir, "page_log")))
    # a title has one row per day, so its window stays as small as the month
    week = Window.partitionBy("title").orderBy(F.unix_date("day")).rangeBetween(-WEEK, -1)
    whole = lambda column: F.col(column).cast("decimal(25,0)")
    days = daily.withColumn("before", F.coalesce(F.sum(whole("views")).over(week), F.lit(0)))
    # seven times the rise is a whole number, so ties are exact
    days = days.withColumn("rises", WEEK * whole("views") - F.col("before")).where("rises > 0")
    days = days.where(F.col("day") >= F.lit(MONTH_START + dt.timedelta(days=WEEK)))
    ranked = top_k_per_group(days, ["day"], [F.desc("rises"), "title"], top, "rank")
    average = lambda column: F.col(column).cast("double") / WEEK
    return ranked.select("day", "rank", "title", "views", average("before").alias("usual"), average("rises").alias("rise"))


def approx_daily_distinct_titles(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct article titles per day."""
    articles = monthly_articles(read_table(spark, base_dir, "page_log"))
    return articles.groupBy("day").agg(
        F.approx_count_distinct("title", rsd=rsd).cast("double").alias("approx_titles")
    )


def approx_top_titles_daily(spark: SparkSession, base_dir: str, k: int = 10, capacity: int = 200) -> DataFrame:
    """Ten most viewed articles per day from mergeable frequent-item summaries.

    With ``capacity`` counters per day and task, each estimate is within
    ``V/(capacity+1)`` of the exact daily views, V being the day's total.
    """
    articles = monthly_articles(read_table(spark, base_dir, "page_log"))
    estimates = frequent_items(articles, "day", "title", "views", capacity=capacity)
    top = top_k_per_group(estimates, ["day"], [F.desc("est"), "title"], k, rank_col="rank")
    return top.select(
        "day", F.col("rank").cast("int").alias("rank"), "title", F.col("est").cast("double").alias("approx_views")
    )


# ---------------------------------------------------------------- hourly queries

def hourly_raw_line_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw lines per hourly file, bad and repeated lines included."""
    return read_table(spark, base_dir, "page_log").groupBy("log_file").agg(F.count(F.lit(1)).alias("lines"))


def hourly_total_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Views summed over every row of a file whose third field is an integer."""
    parsed = parsed_log(read_table(spark, base_dir, "page_log"))
    return parsed.groupBy("log_file").agg(
        F.coalesce(F.sum("views"), F.lit(0).cast("bigint")).alias("total_views")
    )


def hourly_article_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct kept lines per hourly file; files with none report 0."""
    rows = hourly_rows(read_table(spark, base_dir, "page_log"))
    return rows.groupBy("log_file").agg(
        F.count_distinct(F.when(F.col("kept"), F.col("stripped"))).alias("articles")
    )


def hourly_articles_over_10k(spark: SparkSession, base_dir: str, threshold: int = HOURLY_HIGH_VIEWS) -> DataFrame:
    """Kept lines per file with views strictly above the threshold."""
    kept = hourly_articles(read_table(spark, base_dir, "page_log"))
    return kept.groupBy("log_file").agg(F.count_if(F.col("views") > F.lit(threshold)).alias("over_10k"))


def hourly_max_film_views(spark: SparkSession, base_dir: str, marker: str = FILM_MARKER) -> DataFrame:
    """Highest views per file among kept titles containing the marker text."""
    rows = hourly_rows(read_table(spark, base_dir, "page_log")).where("kept")
    return rows.groupBy("log_file").agg(
        F.max(F.when(F.col("title").contains(marker), F.col("views"))).alias("max_views")
    )


def hourly_top_article(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most viewed kept article of each file; ties go to the smallest title."""
    rows = hourly_rows(read_table(spark, base_dir, "page_log")).where("kept")
    top = top_k_per_group(rows, ["log_file"], [F.desc("views"), "title"], 1)
    return top.select("log_file", "title", "views")


def hourly_article_ranking(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Kept lines of each file with their 1-based position by views, title, then line; each file's ranking is also written as text."""
    out = out_dir or work_path(spark, "hourly_article_ranking")
    kept = hourly_articles(read_table(spark, base_dir, "page_log"))
    ranked = rank_within(kept, ["log_file"], ["views", "title", "stripped"], rank_col="pos")
    ranking = writers.written(ranked.select("log_file", "title", "views", "pos"), f"{out}/table")
    write_hourly_rankings(ranking, f"{out}/files")
    return ranking


def write_hourly_rankings(ranking: DataFrame, path: str) -> None:
    """One folder per log file holding ``title<TAB>views`` lines, ascending by position.

    Rows are range-partitioned on (file, position), so a large file is
    written by several tasks whose part files, read in name order, keep the
    ranking order.
    """
    lines = ranking.select(
        "log_file", "pos", F.concat_ws("\t", "title", F.col("views").cast("string")).alias("value")
    )
    (
        lines.repartitionByRange("log_file", "pos")
        .sortWithinPartitions("log_file", "pos")
        .drop("pos")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("log_file")
        .text(path)
    )
