"""Star-schema aggregation: a fact table joined to its dimensions, filtered, grouped and measured."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def star_aggregate(
    fact: DataFrame,
    dims: list[tuple[DataFrame, str | list[str]]],
    by: list[str | Column],
    measures: list[Column],
    where: Column | None = None,
    subtotals: bool = False,
) -> DataFrame:
    """Join ``fact`` to each ``(dimension, join keys)`` in turn, filter, then aggregate.

    Joins are inner equi-joins on columns named alike on both sides.  The
    planner pushes the filter's per-table parts below the joins, prunes the
    columns each dimension contributes, and, with adaptive execution,
    broadcasts every dimension whose measured size is small while the fact
    table is only scanned once.

    With ``subtotals`` every subset of ``by`` is grouped too, in the same pass;
    a column outside the subset is NULL.  No joined rows give no rows.
    """
    joined = fact
    for dim, keys in dims:
        joined = joined.join(dim, keys, "inner")
    if where is not None:
        joined = joined.where(where)
    return (joined.cube(*by) if subtotals else joined.groupBy(*by)).agg(*measures)
