import numpy as np
import pytest

from cumulus.llm import tiles
from cumulus.llm.hard_negatives import MAX_SQUARE, PRIMES, mine_hard_negatives, primes_for, products, residues

VECTORS = "vec_id bigint, label int, vector array<bigint>, score string"


def brute(rows, every, positives=5, negatives=3, window=(50, 95)):
    """The same by comparing each anchor with all rows in Python's unbounded whole numbers."""
    best = {}
    for vec_id, label, vector in rows:
        if vec_id is not None and label is not None and vector and None not in vector and sum(x * x for x in vector) < MAX_SQUARE:
            best[vec_id] = min(best.get(vec_id, (label, vector)), (label, vector))
    out = []
    for anchor, (label, vector) in best.items():
        if anchor % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, (other, v) in best.items() if i != anchor and len(v) == len(vector))
        for ps, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [(i, -s) for s, i, other in scored if other != label and window[0] * -ps <= -100 * s <= window[1] * -ps]
            out += [(anchor, positive, rank, i, -ps, s) for rank, (i, s) in enumerate(fits[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("bits, width", [(3, 5), (8, 64), (20, 130), (24, 100)])
def test_products_are_exact(bits, width):
    rng = np.random.default_rng(bits)
    a, b = (rng.integers(-(1 << bits), 1 << bits, (n, width)) for n in (40, 70))
    a[0], b[0], b[1] = (1 << bits), (1 << bits), -(1 << bits)  # the largest scores there can be
    primes = primes_for(width << (2 * bits))
    assert (products(residues(a, primes), residues(b, primes), primes) == a @ b.T).all()


def test_all_primes_cover_the_largest_scores():
    assert primes_for(2**62) == PRIMES
    assert all(all(p % d for d in range(2, p)) for p in PRIMES) and 64 * ((max(PRIMES) - 1) // 2) ** 2 < 2**24


@pytest.mark.parametrize("tile", [50, 65_536])
def test_same_negatives_as_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(tiles.meet, "__defaults__", (tile, tile))
    rng = np.random.default_rng(5)
    # few distinct values give many ties, and one label holds a third of all rows
    rows = [(int(i), int(rng.choice([1, 1, 2, 3, -4])), [int(x) for x in rng.integers(-3, 9, 6)]) for i in rng.permutation(400) - 20]
    rows += [(1000, 1, None), (1010, None, [1] * 6), (None, 1, [9] * 6), (1020, 1, []), (1030, 1, [1, None, 3, 4, 5, 6])]
    rows += [(1040, 1, [5, 5, 5]), (1041, 1, [5, 4, 5]), (1042, 2, [4, 4, 4]), (1050, 2, [1 << 40] * 6), (1060, 9, [1] * 6)]
    rows += [(1070, 1, [7] * 6), (1070, 1, [7] * 6), (1070, 2, [8] * 6), (1080, 1, [1 << 25] * 6), (1081, 1, [1 << 24] * 6), (1082, 2, [1 << 24] * 6)]
    df = spark.createDataFrame([(*r, "clash") for r in rows], VECTORS)
    out = [tuple(r) for r in mine_hard_negatives(df, "vec_id % 10 = 0").collect()]
    assert sorted(out) == brute(rows, 10)
    assert any(r[0] == 1080 for r in out)


def test_no_rows(spark):
    assert mine_hard_negatives(spark.createDataFrame([], VECTORS), "vec_id % 10 = 0").count() == 0
