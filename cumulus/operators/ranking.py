"""Ranking, top-k and n-th row operators.

Every ordering passed here should be total (end it with a key) so that
results do not depend on partitioning.

``rank_within`` numbers rows inside groups without a window over the group:
a window would move a whole group into one task, and a single hot group
(one log file, one popular search term) can hold a large share of all rows.
Instead the rows are range-partitioned on (group, order), so a big group
spans many tasks, and each row's position is its offset inside its
partition plus the row counts of the same group in earlier partitions.  The
table of counts has one row per (partition, group) piece.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits


def _as_columns(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def rank_within(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list,
    rank_col: str = "rank",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``rank_col``: the 1-based position of each row in its group's order.

    ``group_cols`` may be empty for one global ranking.  ``order_cols`` are
    names or sort expressions such as ``F.desc('score')``.  The sorted rows
    are checkpointed to the session's checkpoint folder, so the numbering
    is computed once and survives executor loss.
    """
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = _as_columns(group_cols) + _as_columns(order_cols)
    tagged = (
        df.repartitionByRange(parts, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _ROW_BITS) - 1)))
        .checkpoint(eager=True)
    )
    pieces = tagged.groupBy("_part", *group_cols).agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    earlier = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    p = pieces.alias("_p")
    t = tagged.alias("_t")
    cond = reduce(
        lambda a, b: a & b,
        [F.col(f"_t.{c}").eqNullSafe(F.col(f"_p.{c}")) for c in ["_part", *group_cols]],
    )
    ranked = t.join(p, cond, "inner").select(
        "_t.*",
        (F.col("_p._offset") + F.col("_t._row") - F.col("_p._first") + 1).alias(rank_col),
    )
    return ranked.drop("_part", "_row")


def top_k_per_group(df: DataFrame, group_cols: list[str], order_cols: list, k: int, rank_col: str | None = None) -> DataFrame:
    """The first ``k`` rows of each group in the given order.

    Planned as a window with a group limit: each task keeps at most ``k``
    rows per group before the shuffle, so a hot group never sends more than
    ``k`` rows per task.
    """
    name = rank_col or "_rn"
    w = Window.partitionBy(*group_cols).orderBy(*_as_columns(order_cols))
    out = df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)
    return out if rank_col else out.drop(name)


def nth_row(df: DataFrame, order_cols: list, n: int) -> DataFrame:
    """The ``n``-th row (1-based) in the given order; no row when there are fewer."""
    return df.orderBy(*_as_columns(order_cols)).offset(n - 1).limit(1)
