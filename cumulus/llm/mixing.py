"""Mix sources so that each contributes a wanted share of all words.

1. Every source is divided by a hash of its rows into blocks, whose words are
   counted over all rows.
2. The words wanted of a source are met with whole blocks in random order,
   each taken once, or up to three times if the source must be repeated.
3. A splitting tree deals each source's quota of blocks to the output shards.
   At each node the shards are halved, and the left half's quotas are drawn
   from the multivariate hypergeometric distribution.  So every shard gets
   its exact number of blocks and a random share of each source.  Sources are
   dealt in parts: a first tree gives each part its room in every shard, and
   one tree a part fills it.
4. A shard takes the next blocks of each source's random order, so shards are
   disjoint, and its rows are ordered by a hash.

There may be any number of sources, as all that is planned by source or block
stays in tables.  Only the final ordering has to shuffle texts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cumulus.operators.ranking import rank_within
from cumulus.session import work_path
from cumulus.sources.tables import read_table
from cumulus.sources.writers import written

#: Blocks over all sources, and the least and most blocks of one source.
_ALL_BLOCKS, _LEAST, _MOST = 1 << 17, 16, 2048
#: Parts that sources are planned in.
_PARTS = 1024
#: Weights of the sources in code point order, null last, and again from the first.
WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def with_targets(sources: DataFrame) -> DataFrame:
    """Add ``target``: all words shared by ``weight``; what exceeds ``MAX_REPEATS`` times a source's ``source_size`` goes to the others.

    A source gets the same number of words for each unit of weight, unless
    that is above its limit.  Each round fixes the sources above it, which
    raises the number for the rest, until none is added.
    """
    most = MAX_REPEATS * F.col("source_size")
    total = float(sources.agg(F.sum("source_size")).first()[0] or 0)
    unit, fixed = 0.0, -1
    while True:
        above = F.lit(unit) * F.col("weight") > most
        count, taken, free = sources.agg(F.count_if(above), F.sum(F.when(above, most)), F.sum(F.when(~above, F.col("weight")))).first()
        if count == fixed or not free:
            return sources.withColumn("target", F.least(F.lit(unit) * F.col("weight"), most.cast("double")))
        unit, fixed = (total - (taken or 0)) / free, count


def choose_blocks(words: np.ndarray, target: float, rng: np.random.Generator) -> np.ndarray:
    """How often to take each block so that its words come near the target."""
    total = int(words.sum())
    if not total:
        return np.zeros(len(words), dtype=np.int64)
    repeats = np.full(len(words), min(MAX_REPEATS, int(target // total)), dtype=np.int64)
    left = target - repeats[0] * total
    if repeats[0] < MAX_REPEATS:
        # choose the smaller part: the blocks to add, or those to leave out
        adding = left <= total / 2
        chosen, room = np.zeros(len(words), dtype=bool), left if adding else total - left
        for block in rng.permutation(len(words)):
            if words[block] <= room:
                chosen[block] = True
                room -= words[block]
        others = np.flatnonzero(~chosen)
        least = others[np.argmin(words[others])] if len(others) else 0
        if len(others) and words[least] - room < room:
            chosen[least] = True
        repeats += chosen if adding else ~chosen
    return repeats


def even_rooms(total: int, shards: int) -> np.ndarray:
    """The total divided among the shards, at most one apart."""
    return np.diff(np.arange(shards + 1) * total // shards)


def split_quotas(quotas: np.ndarray, rooms: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Deal the quotas to shards that have ``rooms`` for them; one row of counts per shard."""
    if len(rooms) == 1:
        return quotas[None, :]
    left = len(rooms) // 2
    own = rng.multivariate_hypergeometric(quotas, int(rooms[:left].sum()), method="marginals")
    return np.concatenate([split_quotas(own, rooms[:left], rng), split_quotas(quotas - own, rooms[left:], rng)])


def _plan(counted: DataFrame, shards: int, seed: int) -> DataFrame:
    """``source``, ``block``, ``source_size``, ``target`` and ``shards`` for each of the counted blocks."""
    spark = counted.sparkSession
    sizes = counted.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = rank_within(sizes.withColumn("unnamed", F.col("source").isNull()), [], ["unnamed", "source"]).drop("unnamed")
    weight = F.element_at(F.array(*[F.lit(w) for w in WEIGHTS]), (F.pmod(F.col("rank") - 1, F.lit(len(WEIGHTS))) + 1).cast("int"))
    sources = with_targets(written(order.select("source", "source_size", weight.alias("weight")), work_path(spark, "mixed-sources")))
    blocks = counted.join(sources.withColumnRenamed("source", "name"), counted["source"].eqNullSafe(F.col("name")))
    blocks = blocks.select("source", "block", "size", "source_size", "target", F.pmod(F.xxhash64("source"), F.lit(_PARTS)).cast("int").alias("part"))

    def choose(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["source", "block"], ignore_index=True)
        rng = np.random.default_rng([seed, int(part["part"].iloc[0])])
        part["repeats"] = np.zeros(len(part), dtype=np.int64)
        for own in part.groupby("source", dropna=False).indices.values():
            part.loc[own, "repeats"] = choose_blocks(part["size"].to_numpy()[own], float(part["target"].iloc[own[0]]), rng)
        return part

    schema = "source string, block int, size bigint, source_size bigint, target double, part int"
    chosen = written(blocks.groupBy("part").applyInPandas(choose, f"{schema}, repeats bigint"), work_path(spark, "mixed-blocks"))

    quotas = np.zeros(_PARTS, dtype=np.int64)
    for part, quota in chosen.groupBy("part").agg(F.sum("repeats")).collect():
        quotas[part] = quota
    # each part's even share, and what is left over dealt by the tree
    rest = quotas % shards
    rooms = quotas // shards + split_quotas(rest, even_rooms(int(rest.sum()), shards), np.random.default_rng(seed))

    def deal(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["source", "block"], ignore_index=True)
        number = int(part["part"].iloc[0])
        rng = np.random.default_rng([seed, _PARTS + number])
        repeats, sources = part["repeats"].to_numpy(), list(part.groupby("source", dropna=False).indices.values())
        dealt = split_quotas(np.array([repeats[own].sum() for own in sources], dtype=np.int64), rooms[:, number], rng)
        taken: list[list[int]] = [[] for _ in range(len(part))]
        for i, own in enumerate(sources):
            for at, shard in zip(rng.permutation(np.repeat(own, repeats[own])).tolist(), np.repeat(np.arange(shards), dealt[:, i]).tolist()):
                taken[at].append(shard)
        return part[["source", "block", "source_size", "target"]].assign(shards=taken)

    dealt = chosen.groupBy("part").applyInPandas(deal, "source string, block int, source_size bigint, target double, shards array<int>")
    return written(dealt, work_path(spark, "mixture-plan"))


def _planned(docs: DataFrame, shards: int, seed: int) -> DataFrame:
    """Each row of ``docs`` as the struct ``row``, with ``mix`` as in ``plan_mixture``."""
    sources = docs.select(docs["source"]).distinct().count()
    blocks = int(np.clip(_ALL_BLOCKS // max(1, sources), _LEAST, _MOST))
    rows = docs.select(F.struct("*").alias("row"))
    own = rows.select(
        "row", F.col("row.source").cast("string").alias("source"), count_words(F.col("row.text")).alias("size"),
        F.pmod(F.xxhash64("row.doc_id", "row.text", F.lit(seed)), F.lit(blocks)).cast("int").alias("block"),
    )
    counted = written(own.groupBy("source", "block").agg(F.sum("size").alias("size")), work_path(docs.sparkSession, "source-blocks"))
    plan = _plan(counted, shards, seed).withColumnsRenamed({"source": "name", "block": "at"})
    joined = own.join(plan, own["source"].eqNullSafe(plan["name"]) & (own["block"] == plan["at"]))
    return joined.select("row", F.struct("size", "source_size", "target", "shards").alias("mix"))


def plan_mixture(docs: DataFrame, shards: int = 64, seed: int = 11) -> DataFrame:
    """``docs`` with a struct column ``mix``: the row's ``size`` in words, its source's ``source_size`` and
    ``target``, and ``shards``, which has the output shard of each time that the row is taken.

    Sources in code point order, with null, a source of its own, last, weigh
    as in ``WEIGHTS``.  A null text has no words.  A source without words
    isn't taken.  Repeated rows go together.  A column of ``docs`` that is
    named ``mix`` is replaced.  The same rows give the same result, however
    they are partitioned.  An empty table gives no rows.
    """
    return _planned(docs, shards, seed).select(*[F.col("row").getField(c).alias(c) for c in docs.columns if c != "mix"], "mix")


def mix_documents(docs: DataFrame, shards: int = 64, seed: int = 11) -> DataFrame:
    """The mixed rows with all columns of ``docs``, in the order of the output shards, shuffled within each.

    Nulls, repeated rows and empty tables count as in ``plan_mixture``.  A
    shard may span several partitions, so its size isn't bound by a task's
    memory.
    """
    drawn = _planned(docs, shards, seed).select("row", F.posexplode("mix.shards").alias("turn", "shard"))
    keys = [F.col("shard"), F.xxhash64("row.doc_id", "row.text", "turn")]
    return drawn.repartitionByRange(*keys).sortWithinPartitions(*keys).select("row.*")


def mixed_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document the mixture takes, beside its source's size and target."""
    mixed = plan_mixture(read_table(spark, base_dir, "documents"))
    return mixed.select(
        "doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.size") * F.size("mix.shards")).alias("taken"), "mix.shards"
    )
