import math
import random

import numpy as np
from pyspark.sql import functions as F

from cumulus.llm import top_k
from cumulus.llm.top_k import cover_tree, search_top_k, whole_vector


def brute(rows, k=5):
    good = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for q, a in good:
        if q % 50 == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in good if i != q and len(a) == len(b))
            out += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:k])]
    return sorted(out)


def found(spark, rows):
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").withColumn("rank", F.lit("clash"))
    vectors = df.select("vec_id", whole_vector(F.col("embedding")).alias("vector"), "rank")
    return sorted(tuple(r) for r in search_top_k(vectors.repartition(3), F.col("vec_id") % 50 == 0).collect())


def test_same_as_brute_force(spark, monkeypatch):
    monkeypatch.setattr(top_k, "_FIRST", 50)
    monkeypatch.setattr(top_k, "BLOCK", 10)
    monkeypatch.setattr(top_k, "_LEAF", 8)
    rng = random.Random(3)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(12)]
    near = lambda: [float(np.float32(x + rng.gauss(0, 0.05))) for x in rng.choice(centres)]
    rows = [(i, near()) for i in range(1500)] + [(2000 + i, [1.0] * 6) for i in range(300)]  # ties
    rows += [(50_000, None), (50_050, []), (50_100, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (50_150, [math.nan] + [0.0] * 5), (50_200, [math.inf] + [0.0] * 5), (None, [9.0] * 6), (50_250, [1.0, 2.0]), (3, [1.0, -2.0])]
    assert found(spark, rows) == brute(rows)


def test_few_rows(spark):
    assert found(spark, []) == []
    assert found(spark, [(50, [1.0])]) == []
    assert found(spark, [(50, [1.0]), (7, [-0.5]), (100, [2.0])]) == [(50, 1, 100, 131072), (50, 2, 7, -32768), (100, 1, 50, 131072), (100, 2, 7, -65536)]


def test_nodes_cover_their_rows():
    rng = np.random.default_rng(1)
    centres = rng.normal(0, 100, (20, 5))
    data = centres[rng.integers(0, 20, 3000)] + rng.normal(0, 1, (3000, 5))
    seen, nodes = [], [cover_tree(data, np.arange(3000))]
    assert nodes[0].children
    while nodes:
        node = nodes.pop()
        assert np.sqrt(((data[node.rows] - node.centre) ** 2).sum(axis=1)).max() <= node.radius + 1e-9
        nodes += node.children
        seen += [] if node.children else node.rows.tolist()
    assert sorted(seen) == list(range(3000))
