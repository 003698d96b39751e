"""Telling rows that a join would drop before they are shuffled for it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

#: Words of 64 bits in the bitmap of a column's values: 4 MB, however many there are.
_WORDS = 1 << 19


def _place(value: Column) -> tuple[Column, Column]:
    hashed = F.xxhash64(value)
    return F.pmod(hashed, F.lit(_WORDS)), F.pmod(F.shiftright(hashed, 32), F.lit(64)).cast("int")


def may_be_in(value: Column, values: DataFrame) -> Column:
    """True for each value in the one column of ``values``, and false for most others.

    A join still has to follow, but with few rows.  ``value`` must have the column's type.
    """
    word, bit = _place(values[values.columns[0]])
    words = values.select(word.alias("word"), bit.alias("bit")).groupBy("word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits"))
    every = values.sparkSession.range(_WORDS).toDF("word").join(words, "word", "left").select("word", F.coalesce("bits", F.lit(0).cast("bigint")).alias("bits"))
    bitmap = every.agg(F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("all")).select(F.col("all.bits")).scalar()
    word, bit = _place(value)
    return F.getbit(F.get(bitmap, word.cast("int")), bit) == 1
