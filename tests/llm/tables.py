"""Small document tables for the tests of this folder; all texts are made up."""

import random

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def documents(spark, rows):
    """Documents from (doc_id, text) or (doc_id, text, source)."""
    rows = [(r[0], r[1], None, r[2] if len(r) > 2 else "a", None) for r in rows]
    return spark.createDataFrame(rows, DOCUMENTS)


def words(rng: random.Random, n: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def odd_rows(seed: int = 3):
    """Nulls, empty, repeated and long texts, repeated and null ids."""
    rng = random.Random(seed)
    long = words(rng, 30_000)
    return [
        (1, None), (2, ""), (3, " \t\n"), (4, "one"), (5, "one"), (5, "one"), (6, long), (7, long + " end"), (None, "no id"), (None, None),
        (8, "é" * 50), (9, "　x y"), (-10, "below zero"), (2**62, "far"), *[(100 + i, words(rng, rng.randrange(1, 300))) for i in range(150)],
        *[(400 + i, "a very common text") for i in range(200)],
    ]
