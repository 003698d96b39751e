"""Even shards that keep linked documents together: balanced label propagation.

Every linked document starts in a shard given by its hash.  In each round it
looks at the shards of its neighbours and asks to move to the one where most
of them are.  A shard admits only as many as its quota has room for.  Moves
go to lower and to higher shards in turn, so two neighbours don't swap places
for ever.  Rounds are joins and aggregations of the links; documents without
links take no part.

At the end each shard takes exactly its quota of rows, linked documents
first, and the free places go to all the others.  Sizes are at most one row
apart, whatever the links are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cumulus.operators.ranking import rank_within
from cumulus.sources.tables import read_table

SHARDS = 16
MAX_ROUNDS = 12


def _lookup(values: list, at: Column) -> Column:
    """The value at a position counted from 0."""
    return F.get(F.array(*[F.lit(v) for v in values]), at)


def propagate_labels(links: DataFrame, capacity: int, shards: int = SHARDS, rounds: int = MAX_ROUNDS) -> DataFrame:
    """``doc_id``, ``label``, a shard, and ``near``, the smallest of it and its neighbours, for all documents in the links ``a``, ``b``.

    No shard gets many more than ``capacity`` documents; a group that exceeds
    it is split.  Links to null and loops are ignored.
    """
    ends = links.where("a != b").select("a", "b")
    edges = ends.union(ends.select("b", "a")).distinct().checkpoint()
    labels = edges.groupBy("a").agg(F.min("b").alias("b")).select(
        F.col("a").alias("doc_id"), F.pmod(F.xxhash64("a"), F.lit(shards)).cast("int").alias("label"), F.least("a", "b").alias("near")
    )
    quiet = 0
    for turn in range(rounds):
        around = edges.join(labels.toDF("a", "own", "near"), "a").join(labels.select(F.col("doc_id").alias("b"), "label"), "b")
        counts = around.groupBy("a", "own", "near", "label").agg(F.count(F.lit(1)).alias("n"))
        best = counts.groupBy("a", "own", "near").agg(
            F.max(F.struct("n", F.col("label").alias("wish"))).alias("best"), F.max(F.when(F.col("label") == F.col("own"), F.col("n"))).alias("here")
        )
        onward = F.col("best.wish") > F.col("own") if turn % 2 else F.col("best.wish") < F.col("own")
        wish = F.when(onward & (F.col("best.n") > F.coalesce("here", F.lit(0))), F.col("best.wish"))
        asked = best.select(F.col("a").alias("doc_id"), "own", "near", wish.alias("wish")).checkpoint()
        # at most shards * (shards + 1) rows
        load, demand = [0] * shards, [0] * shards
        for own, to, n in asked.groupBy("own", "wish").count().collect():
            load[own] += n
            if to is not None:
                demand[to] += n
        admitted = [min(1.0, max(0, capacity - load[s]) / demand[s]) if demand[s] else 0.0 for s in range(shards)]
        luck = F.pmod(F.xxhash64("doc_id", F.lit(turn)), F.lit(1 << 20)) / (1 << 20)
        labels = asked.select("doc_id", F.when(luck < _lookup(admitted, F.col("wish")), F.col("wish")).otherwise(F.col("own")).alias("label"), "near")
        quiet = 0 if any(demand) else quiet + 1
        if quiet == 2:
            break
    return labels


def shard_documents(docs: DataFrame, links: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``docs`` with ``shard``, from 0, and ``slot``, the row's place in its shard, gapless from 0.

    ``links`` has pairs ``a``, ``b`` of ``doc_id``.  Rows that share a
    ``doc_id`` are linked like one document and count as several rows; a null
    ``doc_id`` has no links.  Columns ``shard`` and ``slot`` of ``docs`` are
    replaced.  An empty table gives no rows.
    """
    total = docs.count()
    quotas = [total // shards + (s < total % shards) for s in range(shards)]
    labels = propagate_labels(links, max(1, total // shards), shards)
    rows = docs.drop("shard", "slot").join(labels.toDF("_linked", "_label", "_near"), F.col("doc_id") == F.col("_linked"), "left").drop("_linked")
    # linked documents of a shard lie side by side, so a full shard cuts few groups
    rows = rows.withColumn("_group", F.coalesce("_label", F.lit(shards))).drop("_label")
    ranked = rank_within(rows, ["_group"], ["_near", "doc_id"], "_rank")
    found = {r[0]: r[1] for r in ranked.groupBy("_group").count().collect()}
    held = [min(found.get(s, 0), quotas[s]) for s in range(shards)]
    # rows over the quotas queue behind those without links, and the queue fills the free places
    queued, ahead = [], found.get(shards, 0)
    for s in range(shards):
        queued.append(ahead - held[s])
        ahead += found.get(s, 0) - held[s]
    queued.append(0)
    starts = [sum(quotas[i] - held[i] for i in range(s)) for s in range(shards + 1)]
    at = F.col("_rank") - 1
    fits = at < _lookup([*held, 0], F.col("_group"))
    place = at + _lookup(queued, F.col("_group"))
    free = F.lit(0)
    for s in range(1, shards):
        free = free + (place >= starts[s]).cast("int")
    return ranked.select(
        *[c for c in ranked.columns if c not in ("_group", "_rank", "_near")],
        F.when(fits, F.col("_group")).otherwise(free).cast("int").alias("shard"),
        F.when(fits, at).otherwise(place - _lookup(starts, free) + _lookup(held, free)).cast("bigint").alias("slot"),
    )


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spread all documents over 16 shards of equal row counts, with equal texts in one shard."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, base_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_hash")
    ).checkpoint()
    first = docs.groupBy("text_hash", "size").agg(F.min("doc_id").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
    links = docs.join(first, ["text_hash", "size"]).select(F.col("doc_id").alias("a"), "b")
    placed = shard_documents(docs, links)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
