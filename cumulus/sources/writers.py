"""Writers for result tables, delimited text exports and read-optimised layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType


def written(df: DataFrame, path: str) -> DataFrame:
    """Write Parquet and return the table as stored, so that it is computed once however often it is used."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_partitioned(df: DataFrame, path: str, *partition_cols: str) -> None:
    """Write Parquet partitioned by some columns, in place of all that was there.

    Rows are first regrouped by these columns into parts of even size: small
    partitions get one file and large ones are written by many tasks.
    """
    regrouped = df.hint("rebalance", *partition_cols)
    regrouped.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*partition_cols).parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a partitioned table back with its columns in the original order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def write_delimited(df: DataFrame, path: str, sep: str = "\t") -> None:
    """Write every column as text joined by ``sep``, without header or quoting.

    NULLs become empty fields.  Complex columns must be formatted first.
    """
    line = F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns])
    df.select(line.alias("value")).write.mode("overwrite").text(path)


def write_sorted(df: DataFrame, path: str, by: str, key: str, num_files: int | None = None) -> None:
    """Write Parquet range-ordered by one column, and by ``key`` among equal values.

    Each file then covers a narrow, non-overlapping range of ``by`` and its
    footer statistics let scans with a range or equality filter on ``by``
    skip all other files and row groups.  NULLs sort first.  A value that
    many rows share spans several files, as ``key`` tells its rows apart.
    """
    parts = num_files or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        df.repartitionByRange(parts, F.col(by).asc_nulls_first(), key)
        .sortWithinPartitions(F.col(by).asc_nulls_first(), key)
        .write.mode("overwrite")
        .parquet(path)
    )


def write_bucketed(
    df: DataFrame, table: str, path: str, dist_key: str, sort_keys: list[str], buckets: int
) -> None:
    """Save an external table bucketed by ``dist_key`` and sorted by ``sort_keys``.

    Joins and aggregations on ``dist_key`` between tables with the same
    bucketing read co-located buckets and skip the shuffle.  Rows are
    regrouped by the key first, so a bucket has few files; a very common key
    is written by several tasks.
    """
    (
        df.hint("rebalance", dist_key).write.mode("overwrite")
        .format("parquet")
        .option("path", path)
        .bucketBy(buckets, dist_key)
        .sortBy(*sort_keys)
        .saveAsTable(table)
    )
