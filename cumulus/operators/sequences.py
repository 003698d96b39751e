"""Per-entity sequence operators that stay parallel when one entity is hot.

Looking at earlier rows of the same entity (the previous request of a
client, the last put on a key, the last health verdict of an instance) is
naturally a window partitioned by the entity, but such a window puts all
rows of one entity into one task.  Here each entity's sequence is cut into
buckets (hours of its timestamps, or ranges of a sequence number) that are
monotone in the order: windows run per (entity, bucket), and what a bucket
needs from earlier buckets is carried in from a small per-(entity, bucket)
summary.  The summary has one row per non-empty bucket, so its own window
per entity is bounded by the number of buckets, not by the number of rows.

``bucket`` must never decrease along ``order`` within an entity.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F


def _cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def _join_on(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])
    out = left.join(right, cond, "left")
    for k in keys:
        out = out.drop(right[k])
    return out


def previous_values(
    df: DataFrame,
    entity: list[str],
    order: list,
    bucket: str,
    value: str,
    n: int,
    out_col: str = "previous",
) -> DataFrame:
    """Add ``out_col``: the ``value`` of up to ``n`` earlier rows of the entity, oldest first."""
    keys = [*entity, bucket]
    in_bucket = Window.partitionBy(*keys).orderBy(*_cols(order))
    # values are wrapped in a struct because collect_list skips NULLs
    rows = df.withColumn(
        "_prev_in",
        F.transform(F.collect_list(F.struct(F.col(value).alias("_v"))).over(in_bucket.rowsBetween(-n, -1)),
                    lambda e: e["_v"]),
    )

    latest_first = Window.partitionBy(*keys).orderBy(*[c.desc() for c in _cols(order)])
    tail = (
        df.withColumn("_pos", F.row_number().over(latest_first))
        .where(F.col("_pos") <= n)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(F.struct(F.negative("_pos").alias("_p"), F.col(value).alias("_v")))).alias("_tail"))
        .select(*keys, F.transform("_tail", lambda e: e["_v"]).alias("_tail"))
    )
    earlier = Window.partitionBy(*entity).orderBy(bucket).rowsBetween(-n, -1)
    carry = tail.select(*keys, F.flatten(F.collect_list("_tail").over(earlier)).alias("_carry"))
    joined = _join_on(rows, carry, keys)
    both = F.concat(F.coalesce("_carry", F.array().cast(joined.schema["_prev_in"].dataType)), F.col("_prev_in"))
    take = F.least(F.size(both), F.lit(n))
    return joined.withColumn(out_col, F.slice(both, F.size(both) - take + 1, take)).drop("_prev_in", "_carry")


def last_non_null(
    df: DataFrame,
    entity: list[str],
    order: list,
    bucket: str,
    value: str,
    out_col: str,
    include_current: bool = True,
) -> DataFrame:
    """Add ``out_col``: the latest non-null ``value`` of the entity up to this row.

    With ``include_current=False`` only strictly earlier rows count.
    """
    keys = [*entity, bucket]
    end = 0 if include_current else -1
    in_bucket = Window.partitionBy(*keys).orderBy(*_cols(order)).rowsBetween(Window.unboundedPreceding, end)
    rows = df.withColumn("_last_in", F.last(value, ignorenulls=True).over(in_bucket))
    order_struct = F.struct(*_cols(order))
    summary = df.groupBy(*keys).agg(
        F.max_by(F.col(value), F.when(F.col(value).isNotNull(), order_struct)).alias("_bucket_last")
    )
    earlier = Window.partitionBy(*entity).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*keys, F.last("_bucket_last", ignorenulls=True).over(earlier).alias("_carry"))
    joined = _join_on(rows, carry, keys)
    return joined.withColumn(out_col, F.coalesce("_last_in", "_carry")).drop("_last_in", "_carry")
