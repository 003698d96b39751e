"""Keyed Parquet tables that streaming micro-batches add to.

Each micro-batch writes only its own folder, ``whole=false/batch=N``, and a
reader takes each key's newest row.  A micro-batch that is replayed after a
stop replaces its folder as a whole, so a stop at any moment can neither lose
stored rows nor count them twice, and no micro-batch rewrites older data.

From time to time a micro-batch also writes the newest rows of all keys to
``whole=true/batch=N``.  Readers start from the last of these.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

#: Micro-batches between two folders with the newest rows of all keys.
MERGE_EVERY = 50


@dataclass(frozen=True)
class StreamTable:
    """The table at ``path`` with the given columns, stored by ``part``.

    ``newest`` names a column whose largest value decides which row of a key
    is the newest; without it, that is the row written last.  A micro-batch
    must hold at most one row per key.  ``gone`` names a boolean column: a key
    whose newest row has it set is no longer in the table.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: tuple[str, ...]
    part: str | None = None
    newest: str | None = None
    gone: str | None = None

    def _columns(self) -> list[str]:
        return self.spark.createDataFrame([], self.schema).columns

    def _stored(self, last_batch: int | None) -> DataFrame:
        schema = f"{self.schema}, whole boolean, batch bigint"
        try:
            stored = self.spark.read.schema(schema).parquet(self.path)
        except AnalysisException:  # nothing was written yet
            return self.spark.createDataFrame([], schema).limit(0)  # the limit tells the planner that there are no rows
        if last_batch is not None:
            stored = stored.where(F.col("batch") <= last_batch)
        start = stored.where("whole").agg(F.max("batch")).first()[0]
        return stored if start is None else stored.where(F.col("batch") >= start)

    def _newest(self, stored: DataFrame) -> DataFrame:
        order = F.struct(*[c for c in (self.newest, "batch") if c])
        rows = stored.groupBy(*self.keys).agg(F.max_by(F.struct(*self._columns()), order).alias("_row"))
        found = rows.select("_row.*")
        return found.where(~F.col(self.gone)) if self.gone else found

    def start(self, rows: DataFrame) -> None:
        """Store the rows that the table has before the first micro-batch."""
        self._write(rows.select(*self._columns()), "whole=true/batch=-1")

    def rows(self, where: Column | None = None, before: int | None = None, adding: DataFrame | None = None) -> DataFrame:
        """The newest row of each key, among the rows that match ``where`` and, if given, were stored ``before`` a micro-batch.

        ``adding`` are rows of that micro-batch itself, which count as stored
        without being read back.
        """
        stored = self._stored(None if before is None else before - 1)
        stored = stored if where is None else stored.where(where)
        return self._newest(stored if adding is None else stored.unionByName(self._in_batch(adding, before)))

    def batch(self, number: int) -> DataFrame:
        """The rows that one micro-batch added."""
        return self._stored(number).where((F.col("batch") == number) & ~F.col("whole")).select(*self._columns())

    def next_batch(self) -> int:
        """A number above all stored ones, for jobs that aren't streams."""
        last = self._stored(None).agg(F.max("batch")).first()[0]
        return 0 if last is None else last + 1

    def _in_batch(self, updates: DataFrame, batch: int) -> DataFrame:
        """``updates`` as they are read after a micro-batch has stored them."""
        return updates.select(*self._columns(), F.lit(False).alias("whole"), F.lit(batch).cast("bigint").alias("batch"))

    def add(self, updates: DataFrame, batch: int) -> None:
        """Store the rows of a micro-batch."""
        updates = updates.select(*self._columns())
        self._write(updates, f"whole=false/batch={batch}")
        if batch % MERGE_EVERY == MERGE_EVERY - 1:
            self._write(self._newest(self._stored(batch - 1).unionByName(self._in_batch(updates, batch))), f"whole=true/batch={batch}")

    def add_batches(self, updates: DataFrame, number: Column) -> None:
        """Store rows of several batches at once, in place of all that the table had."""
        rows = updates.select(*self._columns(), F.lit(False).alias("whole"), number.cast("bigint").alias("batch"))
        rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("whole", "batch").parquet(self.path)

    def batches(self) -> DataFrame:
        """All stored rows, older ones of a key included."""
        return self._stored(None).select(*self._columns())

    def _write(self, rows: DataFrame, folder: str) -> None:
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
        (writer.partitionBy(self.part) if self.part else writer).parquet(f"{self.path}/{folder}")


def read_table_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, or an empty one when nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)
