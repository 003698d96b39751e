"""Hard negatives for contrastive training, mined by exact inner products.

A positive of an anchor is one of its best matches under the same label.  A
hard negative is a row with another label that scores a little below the
positive: near enough to be hard, far enough not to be a hidden positive.

Scores are whole numbers and must be exact, as they decide ties and the edges
of the window.  Fast matrix products only exist for floating point, so each
product is computed in a residue number system: vectors are reduced modulo a
few small primes, single precision multiplies the residues without rounding,
and the Chinese remainder theorem gives the signed score.  The number of
primes follows from the longest vector.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from cumulus.llm.tiles import meet
from cumulus.operators.ranking import top_k_per_group
from cumulus.session import work_path
from cumulus.sources.writers import written

#: The largest primes below 1024; together they tell apart all scores of up to 2 ** 63.
PRIMES = (1021, 1019, 1013, 1009, 997, 991, 983)
#: Dimensions multiplied at once: 64 products of two residues of at most 510 stay below 2 ** 24, where single precision is exact.
_DIMENSIONS = 64
#: Vectors whose squared length reaches this take no part, as their scores times 100 may not fit 64 bits.
MAX_SQUARE = 1 << 55
#: Scores held at once.
_CELLS = 1 << 20
_NONE = np.iinfo(np.int64).min


def primes_for(largest: int) -> tuple[int, ...]:
    """Enough primes for all scores from -largest to largest."""
    product, count = 1, 0
    while product <= 2 * largest:
        product, count = product * PRIMES[count], count + 1
    return PRIMES[: max(1, count)]


def _centred(x: np.ndarray, p: int) -> np.ndarray:
    half = (p - 1) // 2
    return (x + half) % p - half


def residues(vectors: np.ndarray, primes: tuple[int, ...]) -> list[np.ndarray]:
    """The vectors modulo each prime, from -(p - 1) / 2 to (p - 1) / 2."""
    return [_centred(vectors, p).astype(np.float32) for p in primes]


def products(a: list[np.ndarray], b: list[np.ndarray], primes: tuple[int, ...]) -> np.ndarray:
    """Exact inner products of all rows of ``a`` with all rows of ``b``, both given by their residues."""
    total, known = np.zeros((len(a[0]), len(b[0])), dtype=np.int64), 1
    for x, y, p in zip(a, b, primes):
        rest = np.zeros_like(total)
        for i in range(0, x.shape[1], _DIMENSIONS):
            rest += (x[:, i : i + _DIMENSIONS] @ y[:, i : i + _DIMENSIONS].T).astype(np.int64)
        # the total is right modulo all primes so far; its next digit makes it right modulo p
        digit = _centred((rest - total) % p * pow(known, -1, p), p)
        total += digit * np.int64(known)
        known *= p
    return total


def best(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` largest scores of each row; ties go to the first column, ``_NONE`` is left out."""
    rows, columns, every = [], [], np.arange(len(scores))
    for _ in range(min(k, scores.shape[1])):
        column = scores.argmax(axis=1)
        there = scores[every, column] > _NONE
        rows.append(every[there])
        columns.append(column[there])
        scores[every, column] = _NONE
    return (np.concatenate(rows), np.concatenate(columns)) if rows else (np.zeros(0, dtype=np.int64),) * 2


def _numbers(table: pa.Table, name: str) -> np.ndarray:
    return table.column(name).combine_chunks().to_numpy(zero_copy_only=False).astype(np.int64)


def _groups(anchors: pa.Table, rows: pa.Table, by: str) -> Iterator[tuple[pa.Table, pa.Table]]:
    """The anchors and rows that share each value of ``by``; rows in the order of their ids."""
    own, other = _numbers(anchors, by), _numbers(rows, by)
    for value in np.intersect1d(own, other):
        yield anchors.filter(pa.array(own == value)), rows.filter(pa.array(other == value)).sort_by("vec_id")


def _scored(anchors: pa.Table, rows: pa.Table, primes: tuple[int, ...]) -> Iterator[tuple[slice, np.ndarray]]:
    """Scores of all rows for a few anchors at a time."""
    matrix = lambda t: t.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(t), -1)
    a, b = residues(matrix(anchors), primes), residues(matrix(rows), primes)
    step = max(1, _CELLS // len(rows))
    for at in range(0, len(anchors), step):
        yield slice(at, at + step), products([x[at : at + step] for x in a], b, primes)


def _table(parts: list[tuple], names: list[str]) -> pa.Table:
    columns = [np.concatenate(column) for column in zip(*parts)] if parts else [np.zeros(0, dtype=np.int64)] * len(names)
    return pa.table([pa.array(c, pa.int64()) for c in columns], names=names)


def mine_hard_negatives(
    vectors: DataFrame, anchors: str, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95)
) -> DataFrame:
    """Hard negatives for each anchor and each of its positives.

    ``vectors`` has ``vec_id``, a whole-numbered ``label`` and ``vector``, an
    array of whole numbers; ``anchors`` is an SQL condition on ``vec_id`` and
    ``label``.  An anchor's positives are the other rows of its label with the
    highest inner products.  The negatives of a positive are the best rows of
    other labels that score from ``window[0]`` to ``window[1]`` percent of it.
    Everywhere ties go to the smaller ``vec_id``, and fewer rows give fewer
    results; a positive with a negative score has no negatives.

    Columns: ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Rows with a null in any of the three columns, within the vector too, take
    no part, nor do empty vectors and those of ``MAX_SQUARE`` or more.  Only
    vectors of one length are compared.  Of rows that share a ``vec_id``, the
    one with the smallest label and vector counts.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    whole = vectors.where("vec_id IS NOT NULL AND label IS NOT NULL AND size(vector) > 0 AND forall(vector, x -> x IS NOT NULL)").select(
        F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("bigint").alias("label"), F.col("vector").cast("array<bigint>").alias("vector")
    )
    one = whole.where(square < MAX_SQUARE).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("_v")).select("vec_id", "_v.*")
    rows = written(one.withColumn("width", F.size("vector")), work_path(spark, "mining-vectors"))
    longest = rows.agg(F.max(square)).first()[0] or 0.0  # no score exceeds it; the sum may be rounded
    primes = primes_for(int(longest * (1 + 1e-9)) + 1)
    asked = rows.where(anchors)

    def find_positives(own: pa.Table, others: pa.Table) -> pa.Table:
        found = []
        for a, b in (pair for both in _groups(own, others, "width") for pair in _groups(*both, "label")):
            a_ids, b_ids = _numbers(a, "vec_id"), _numbers(b, "vec_id")
            for part, scores in _scored(a, b, primes):
                allowed = np.where(a_ids[part, None] != b_ids, scores, _NONE)
                at, other = best(allowed, positives)
                found.append((a_ids[part][at], b_ids[other], scores[at, other]))
        return _table(found, ["anchor_id", "positive_id", "positive_score"])

    near = meet(asked, rows, ("vec_id", "vec_id"), find_positives, "anchor_id bigint, positive_id bigint, positive_score bigint")
    near = top_k_per_group(near, ["anchor_id"], [F.desc("positive_score"), "positive_id"], positives)
    targets = near.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("_p"))
    targets = asked.join(targets, asked["vec_id"] == targets["anchor_id"]).select(
        "vec_id", "label", "vector", "width", F.col("_p.positive_id").alias("positive_id"), F.col("_p.positive_score").alias("positive_score")
    )
    targets = written(targets, work_path(spark, "mining-positives"))

    def find_negatives(own: pa.Table, others: pa.Table) -> pa.Table:
        found = []
        for a, b in _groups(own, others, "width"):
            a_ids, b_ids, a_labels, b_labels = _numbers(a, "vec_id"), _numbers(b, "vec_id"), _numbers(a, "label"), _numbers(b, "label")
            lists = a.column("positive_id").combine_chunks()
            starts = lists.offsets.to_numpy() - lists.offsets[0].as_py()
            ids, wanted = lists.flatten().to_numpy(), a.column("positive_score").combine_chunks().flatten().to_numpy()
            for part, scores in _scored(a, b, primes):
                scores = np.where(a_labels[part, None] != b_labels, scores, _NONE)
                for nth in range(positives):
                    has = np.flatnonzero(np.diff(starts)[part] > nth)
                    place = starts[:-1][part][has] + nth
                    low, high = -(-window[0] * wanted[place] // 100), window[1] * wanted[place] // 100
                    own_scores = scores[has]
                    fits = (own_scores >= low[:, None]) & (own_scores <= high[:, None])
                    at, other = best(np.where(fits, own_scores, _NONE), negatives)
                    found.append((a_ids[part][has][at], ids[place][at], wanted[place][at], b_ids[other], own_scores[at, other]))
        return _table(found, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    hard = meet(
        targets, rows, ("vec_id", "vec_id"), find_negatives,
        "anchor_id bigint, positive_id bigint, positive_score bigint, negative_id bigint, negative_score bigint",
    )
    hard = top_k_per_group(hard, ["anchor_id", "positive_id"], [F.desc("negative_score"), "negative_id"], negatives, "rank")
    return hard.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
