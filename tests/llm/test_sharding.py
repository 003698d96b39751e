import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cumulus.llm.sharding import propagate_labels, shard_documents
from tests.llm.tables import documents, odd_rows


def check(rows, shards):
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = [len(slots.get(s, [])) for s in range(shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1


def test_groups_stay_together_in_even_shards(spark):
    rng = random.Random(1)
    groups = [rng.choice([1] * 60 + [2, 3, 7, 40]) for _ in range(900)]
    ids = iter(rng.sample(range(10**6), sum(groups)))
    groups = [[next(ids) for _ in range(n)] for n in groups]
    links = [(g[0], i) for g in groups for i in g[1:]]
    docs = documents(spark, [(i, "") for g in groups for i in g]).withColumn("shard", F.lit("clash"))
    out = shard_documents(docs, spark.createDataFrame(links, "a bigint, b bigint"), 8).collect()
    check(out, 8)
    shard = {r.doc_id: r.shard for r in out}
    cut = sum(shard[a] != shard[b] for a, b in links)
    assert len(links) > 300 and cut <= 0.05 * len(links)


def test_a_group_larger_than_a_shard_is_split(spark):
    docs = documents(spark, [(i, "") for i in range(300)])
    links = spark.createDataFrame([(0, i) for i in range(1, 200)], "a bigint, b bigint")
    assert max(Counter(r.label for r in propagate_labels(links, 30, 10).collect()).values()) < 60
    check(shard_documents(docs, links, 10).collect(), 10)


@pytest.mark.parametrize("rows", [[], [(1, "a")], odd_rows()], ids=["empty", "one", "odd"])
def test_odd_tables(spark, rows):
    links = spark.createDataFrame([(5, 4), (4, None), (None, None), (77, 78)], "a bigint, b bigint")
    out = shard_documents(documents(spark, rows), links, 4).collect()
    assert Counter((r.doc_id, r.text) for r in out) == Counter(rows)
    check(out, 4)
