"""Range (band) joins as equi-joins on buckets of several widths.

Spark plans a join on ``lo <= key <= hi`` as a nested loop.  Instead, keys
are cut into buckets, each width 256 times the one before, and every range is
covered by the widest buckets that fit into it.  So a range takes a few
hundred buckets at most for each width, however far apart its ends are and
however sparse the keys.  Only keys are joined on buckets; the records
follow by key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

_FIRST_BITS = 6  # the narrowest buckets hold 64 keys
_STEP_BITS = 8
_LEVELS = 8  # the widest hold 2 ** 62 keys


def _covering_buckets(lo: Column, hi: Column) -> list[Column]:
    """For each width the runs of buckets ``(level, bucket)`` that cover the range together."""
    first, last = F.shiftright(lo, _FIRST_BITS), F.shiftright(hi, _FIRST_BITS)
    runs = []
    open_ = F.lit(True)
    run = lambda level, start, end: F.transform(F.sequence(start, end), lambda b: F.struct(F.lit(level).alias("level"), b.alias("bucket")))
    none = F.array().cast("array<struct<level:int,bucket:bigint>>")
    for level in range(_LEVELS):
        inner_first = F.shiftright(first + ((1 << _STEP_BITS) - 1), _STEP_BITS)
        inner_last = F.shiftright(last + 1, _STEP_BITS) - 1
        wider = (inner_first <= inner_last) & F.lit(level < _LEVELS - 1)
        before, after = F.shiftleft(inner_first, _STEP_BITS) - 1, F.shiftleft(inner_last + 1, _STEP_BITS)
        runs += [
            F.when(open_ & ~wider, run(level, first, last)).otherwise(none),
            F.when(open_ & wider & (first <= before), run(level, first, before)).otherwise(none),
            F.when(open_ & wider & (after <= last), run(level, after, last)).otherwise(none),
        ]
        open_ = open_ & wider
        first, last = inner_first, inner_last
    return runs


def range_join(requests: DataFrame, lo: str, hi: str, records: DataFrame, key: str) -> DataFrame:
    """Every (request, record) pair with ``lo <= key <= hi``, for bigint bounds and keys.

    NULL bounds and inverted ranges give no pairs.  Output has all request
    columns followed by all record columns.
    """
    buckets = F.flatten(F.array(*_covering_buckets(F.col(lo), F.col(hi))))
    wanted = requests.where(F.col(lo) <= F.col(hi)).withColumn("_at", F.explode(buckets))
    levels = F.array(*[
        F.struct(F.lit(i).alias("level"), F.shiftright(F.col("_key"), _FIRST_BITS + i * _STEP_BITS).alias("bucket")) for i in range(_LEVELS)
    ])
    keys = records.select(F.col(key).alias("_key")).where("_key IS NOT NULL").distinct().withColumn("_at", F.explode(levels))
    pairs = wanted.join(keys, "_at").where(F.col("_key").between(F.col(lo), F.col(hi)))
    joined = pairs.alias("_p").join(records.alias("_r"), F.col("_p._key") == F.col(f"_r.{key}"))
    return joined.select(*[f"_p.{c}" for c in requests.columns], *[f"_r.{c}" for c in records.columns])
