"""Readers for raw text inputs: hourly page-count files, text corpora and SQL tables.

Each reader returns the same columns as the corresponding Parquet table, so
the query plans run unchanged on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F


def read_pagecount_files(spark: SparkSession, path: str) -> DataFrame:
    """Hourly ``pagecounts-yyyyMMdd-HHmmss`` text files as ``(log_file, line)``.

    The name, which carries the date, is that of the file or, if the file is a
    part of a log, of its folder (``log_file=`` before it is dropped).  It
    comes from the scan's hidden ``_metadata`` column; lines are kept exactly
    as read.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    file, folder = F.col("_metadata.file_name"), F.regexp_extract("_metadata.file_path", r"(?:/|=)(pagecounts-[^/=]*)/[^/]*$", 1)
    named = F.when(file.startswith("pagecounts-") | (folder == ""), file).otherwise(folder)
    return lines.select(named.alias("log_file"), F.col("value").alias("line"))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """A plain-text corpus as ``(line_id, line)``, one row per line.

    ``line_id`` is unique but not dense; it is built from the file and the
    position inside it, so no shuffle or driver round trip is needed.
    """
    lines = spark.read.text(path)
    return lines.select(F.monotonically_increasing_id().alias("line_id"), F.col("value").alias("line"))


def read_sql_table(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """A relational table read over JDBC, split across tasks by ranges of ``partition_column``.

    Each task reads one range of the (numeric) column, so a large table is
    read in parallel; rows outside the bounds still land in the first or
    last range.
    """
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=properties or {},
    )
