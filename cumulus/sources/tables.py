"""Reading the input tables.

Each table is one Parquet dataset named ``<name>.parquet`` inside a base
folder.  Reads stay lazy so that Catalyst pushes filters and column
selections into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The table ``name`` of the data set in ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))
