"""Approximate heaviest items per group with mergeable Misra-Gries summaries.

Spark has no frequent-items aggregate with error bounds, so each task keeps
a summary of at most ``capacity`` weighted counters per group while it reads
its rows (Agarwal et al., *Mergeable Summaries*, 2012).  When a group has
more counters, the (capacity+1)-th largest weight is subtracted from all of
them and those that reach zero are dropped.  Only the summaries are
shuffled: at most ``capacity`` rows per group per task, however many
distinct items there are.

Summed over tasks, an item's estimate ``est`` satisfies
``true - total/(capacity+1) <= est <= true``, where ``total`` is the group's
summed weight.  Weights must be non-negative.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, functions as F


def _prune(summary: pd.DataFrame, keys: list[str], weight: str, capacity: int) -> pd.DataFrame:
    """Misra-Gries reduction: keep at most ``capacity`` counters per group."""
    sizes = summary.groupby(keys[0], sort=False)[weight].transform("size")
    if (sizes <= capacity).all():
        return summary
    order = summary.groupby(keys[0], sort=False)[weight].rank(method="first", ascending=False)
    cut = summary[weight].where(order == capacity + 1)
    threshold = cut.groupby(summary[keys[0]]).transform("max").fillna(0)
    reduced = summary.assign(**{weight: summary[weight] - threshold})
    return reduced[reduced[weight] > 0]


def frequent_items(df: DataFrame, group_col: str, item_col: str, weight_col: str, capacity: int = 200) -> DataFrame:
    """Estimated weight of the heavy items of each group.

    Returns ``(group_col, item_col, est)`` with at most ``capacity`` rows per
    group per input partition before the merge.
    """
    keys = [group_col, item_col]
    schema = df.select(group_col, item_col, F.col(weight_col).cast("long").alias("_w")).schema
    slack = 4 * capacity

    def summarise(batches):
        summary = None
        for batch in batches:
            if batch.empty:
                continue
            part = batch.groupby(keys, sort=False, dropna=False)["_w"].sum().reset_index()
            summary = part if summary is None else (
                pd.concat([summary, part]).groupby(keys, sort=False, dropna=False)["_w"].sum().reset_index()
            )
            if summary.groupby(group_col, sort=False).size().max() > slack:
                summary = _prune(summary, keys, "_w", capacity)
        if summary is not None:
            yield _prune(summary, keys, "_w", capacity)

    sketches = df.select(group_col, item_col, F.col(weight_col).cast("long").alias("_w")).mapInPandas(summarise, schema)
    return sketches.groupBy(*keys).agg(F.sum("_w").alias("est"))
