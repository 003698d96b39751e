import random
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.tables import documents, words


def test_stages_filter_mix_and_pack(spark, scratch):
    # made-up prose, with junk, copies and near copies of it
    rng = random.Random(12)
    syllables = ["the", "of", "reading", "water", "house", "under", "light", "quiet", "river", "and"]
    prose = lambda: " ".join("".join(rng.sample(syllables, 2)) + ("." if i % 9 == 8 else "") for i in range(80))
    good = [prose() for _ in range(120)]
    rows = [(i, t, f"s{i % 4}") for i, t in enumerate(good)]
    rows += [(1000 + i, good[i] + " ", "s1") for i in range(30)] + [(2000 + i, good[i] + " more.", "s2") for i in range(30)]
    rows += [(3000 + i, "NOW!! BUY!! " * 40 + words(rng, 3), "s3") for i in range(20)]
    documents(spark, rows).write.parquet(f"{scratch}/documents.parquet")

    docs, columns = spark.read.parquet(f"{scratch}/documents.parquet"), None
    kept = []
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES[:4]):
        columns = docs.columns
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{i}")
        docs = spark.read.parquet(f"{scratch}/{i}")
        assert docs.columns == columns
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    assert kept[0] == {r[0] for r in rows if r[0] < 3000}
    # of equal texts the longest original stays
    originals = {*range(30, 120), *range(1000, 1030)}
    assert kept[1] == originals | set(range(2000, 2030)) and kept[2] == originals and kept[3] <= kept[2]

    packed = corpus_pipeline.run(spark, scratch)
    tokens = packed.groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("own")).collect()
    copies = Counter(r.doc_id for r in docs.select("doc_id").collect())
    assert {r.doc_id: r.n for r in tokens} == {r.doc_id: r.own * copies[r.doc_id] for r in tokens} and len(tokens) == len(copies)
