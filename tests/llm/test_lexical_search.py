import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cumulus.llm import lexical_search
from cumulus.llm.lexical_search import Best, search_blocks, search_words
from tests.llm.tables import documents, odd_rows, words

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(docs, searches, k=10):
    """The score of every document for every search, as the formula has it."""
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    number, length = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    wanted = {}
    for search_id, text in searches:
        wanted.setdefault(search_id, set()).update(terms(text))
    out = []
    for search_id, own in wanted.items():
        scores = []
        for doc_id, c in counts:
            m = 10 + 90 * c.total() * number // max(1, length)
            score = sum(math.floor(1000 * math.log((2 * number + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in own if c[t])
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        out += [(search_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


def corpus():
    """Made-up texts with copies, ties, odd characters, and a word that is in nearly all of them."""
    rng = random.Random(8)
    docs = [(i, "the " + words(rng, rng.randrange(1, 200), 300)) for i in range(700)]
    docs += [(1000 + i, docs[5][1].upper()) for i in range(200)] + odd_rows()
    docs += [(5000, "Ünï-code; naïve_x 数据 a.b"), (5001, "\x00w1\x7fw2"), (5002, "İw1 w1")]
    searches = [(i, words(rng, rng.randrange(1, 40), 300)) for i in range(40)] + [(50 + i, docs[i][1]) for i in range(5)]
    searches += [(60, None), (61, ""), (62, "the"), (63, "THE the W1!w1"), (64, "nowhere"), (65, "ünï 数据 B"), (None, "w7"), (None, "w8 end"), (66, "w3"), (66, "w4"), (0, "one")]
    return docs, searches


@pytest.mark.parametrize("block, tile", [(4, 100), (64, 4096)])
def test_same_ranking_as_brute_force(spark, monkeypatch, block, tile):
    monkeypatch.setattr(lexical_search, "BLOCK", block)
    monkeypatch.setattr(lexical_search, "_DOCUMENTS", tile)
    monkeypatch.setattr(lexical_search, "_SEARCHES", tile)
    docs, searches = corpus()
    asked = spark.createDataFrame(searches, "search_id bigint, text string").withColumn("term", F.lit("clash"))
    out = search_words(documents(spark, docs).withColumn("terms", F.lit(0)).repartition(3), asked)
    assert sorted((tuple(r) for r in out.collect()), key=str) == brute(docs, searches)


def test_blocks_are_skipped_without_loss():
    rng = np.random.default_rng(2)
    # topics of their own words, and words that all share, last
    weights = np.zeros((2000, 60))
    for i in range(2000):
        weights[i, rng.integers(0, 5, 3) + 5 * (i % 10)] = rng.integers(1, 1000, 3)
        weights[i, 50 + rng.integers(0, 10, 5)] = rng.integers(1, 1000, 5)
    searches = np.zeros((10, 60))
    for i in range(10):
        searches[i, 5 * i : 5 * i + 5], searches[i, 50:] = 9000, 30
    best = Best(10, 5)
    assert search_blocks(weights, np.arange(2000), searches, best) > 1000
    for i in range(10):
        scores = weights @ searches[i]
        order = np.lexsort((np.arange(2000), -scores))[:5]
        assert best.found[i][1].tolist() == order.tolist() and best.found[i][0].tolist() == scores[order].tolist()


def test_empty_tables(spark):
    none = spark.createDataFrame([], "search_id bigint, text string")
    some = spark.createDataFrame([(1, "a")], "search_id bigint, text string")
    assert search_words(documents(spark, []), some).count() == 0
    assert search_words(documents(spark, [(1, "a")]), none).count() == 0
    assert search_words(documents(spark, [(1, None), (2, "...")]), some).count() == 0
