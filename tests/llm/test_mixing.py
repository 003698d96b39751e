import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cumulus.llm.mixing import choose_blocks, even_rooms, mix_documents, plan_mixture, split_quotas, with_targets
from tests.llm.tables import documents, odd_rows, words


def test_targets_share_the_excess_until_none_is_left(spark):
    def targets(*sources):
        rows = [(i, *s) for i, s in enumerate(sources)]
        return [r.target for r in with_targets(spark.createDataFrame(rows, "i int, source_size bigint, weight double")).orderBy("i").collect()]

    assert targets((10, 5.0), (1000, 2.0), (1000, 1.0), (0, 5.0)) == pytest.approx([30, 1980 * 2 / 3, 1980 / 3, 0])
    assert targets((0, 1.0), (0, 1.0)) == [0, 0]
    # each round lifts the next source above its limit
    sizes = [3**i for i in range(12)]
    out = targets(*[(s, 1.0) for s in sizes])
    assert sum(out) == pytest.approx(sum(sizes)) and all(t <= 3 * s for t, s in zip(out, sizes))
    free = [t for t, s in zip(out, sizes) if t < 3 * s]
    assert max(free) == pytest.approx(min(free)) and max(out) == pytest.approx(free[0])


def test_blocks_come_near_the_target():
    rng = np.random.default_rng(1)
    words = rng.integers(1, 100, 300)
    for share in (0.01, 0.5, 1.0, 1.7, 2.99, 3.0):
        repeats = choose_blocks(words, share * words.sum(), rng)
        assert abs((repeats * words).sum() - share * words.sum()) <= 2 and repeats.max() <= 3


def test_tree_deals_every_block_once_and_evenly():
    quotas = np.array([1000, 10, 0, 333])
    dealt = split_quotas(quotas, even_rooms(1343, 7), np.random.default_rng(2))
    assert dealt.sum(axis=0).tolist() == quotas.tolist()
    assert np.ptp(dealt.sum(axis=1)) <= 1


def test_mixture(spark):
    rng = random.Random(4)
    rows = [(i, words(rng, rng.randrange(1, 60)), rng.choice(["a", "a", "a", "b", None, "Z"])) for i in range(1500)]
    rows += [(5, None, "a"), (None, "x y", "b"), (7, "same row", "b"), (7, "same row", "b"), (9000, None, "empty")]
    docs = documents(spark, rows).withColumn("mix", F.lit("clash"))
    out = plan_mixture(docs, shards=5).select("doc_id", "text", "source", "mix.*").collect()
    assert len(out) == len(rows)
    sizes, taken = Counter(), Counter()
    for r in out:
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) and len(r.shards) <= 3
        sizes[r.source] += r["size"]
        taken[r.source] += r["size"] * len(r.shards)
    for r in out:
        assert r.source_size == sizes[r.source]
        assert abs(taken[r.source] - r.target) <= max(2, 0.01 * r.target)
    again = plan_mixture(docs.repartition(7), shards=5).select("doc_id", "text", "source", "mix.*").collect()
    assert sorted(map(str, out)) == sorted(map(str, again))


def test_mixed_rows_keep_their_columns(spark):
    docs = documents(spark, odd_rows()).withColumns({c: F.lit(c) for c in ("mix", "row", "size", "block", "shard", "turn", "name", "_own")})
    out = mix_documents(docs, shards=3)
    assert out.columns == docs.columns
    copies = defaultdict(int)
    for r in plan_mixture(docs, shards=3).collect():
        copies[r.doc_id, r.text] += len(r.mix.shards)
    assert Counter((r.doc_id, r.text) for r in out.collect()) == Counter({k: n for k, n in copies.items() if n})


def test_any_number_of_sources(spark):
    """Over 50,000 sources of one text each, and one that has a third of all rows."""
    rows = spark.range(90_000).selectExpr("id AS doc_id", "concat('a b c ', id) AS text", "if(id % 3 = 0, 'big', concat('s', id)) AS source")
    found = plan_mixture(rows).selectExpr("source = 'big' AS big", "mix.size * size(mix.shards) AS taken", "mix.target AS target", "mix.shards AS shards")
    total = found.groupBy("big").agg(F.sum("taken").alias("taken"), F.sum("target").alias("target"), F.max("target").alias("most"), F.max(F.size("shards")).alias("repeats")).collect()
    by = {r.big: r for r in total}
    assert by[True].taken == pytest.approx(by[True].most, abs=100) and by[False].repeats == 3 == max(r.repeats for r in total)
    assert by[False].taken == pytest.approx(by[False].target, rel=0.4)  # sources of four words come no nearer
    shards = [r.n for r in found.select(F.explode("shards").alias("s")).groupBy("s").agg(F.count(F.lit(1)).alias("n")).collect()]
    assert len(shards) == 64 and min(shards) > 0.8 * max(shards)


def test_empty_table(spark):
    assert plan_mixture(documents(spark, [])).count() == 0
