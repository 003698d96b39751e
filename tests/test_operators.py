"""The sequence, ranking and sketch operators against brute-force versions on generated rows."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from cumulus.operators.heavy_hitters import frequent_items
from cumulus.operators.ranking import rank_within
from cumulus.operators.sequences import last_non_null, previous_values

ROWS = st.lists(
    st.tuples(
        st.sampled_from(["hot", "hot", "hot", "a", "b", None]),  # one key holds most rows
        st.integers(min_value=0, max_value=40),
        st.one_of(st.none(), st.integers(min_value=-3, max_value=3)),
    ),
    min_size=0,
    max_size=60,
)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _with_order(rows):
    # a unique order column, so every sequence is total
    return [(k, t, i, v) for i, (k, t, v) in enumerate(rows)]


@SETTINGS
@given(ROWS)
def test_previous_values_matches_brute_force(spark, rows):
    data = _with_order(rows)
    df = spark.createDataFrame(data, "k string, t int, i int, v int").withColumn("b", F.floor(F.col("t") / 7))
    got = {r.i: list(r.prev) for r in previous_values(df, ["k"], ["t", "i"], "b", "v", 3, "prev").collect()}
    by_key = defaultdict(list)
    for k, t, i, v in sorted(data, key=lambda r: (r[1], r[2])):
        by_key[k].append((i, v))
    want = {}
    for seq in by_key.values():
        for pos, (i, _) in enumerate(seq):
            want[i] = [v for _, v in seq[max(0, pos - 3):pos]]
    assert got == want


@SETTINGS
@given(ROWS, st.booleans())
def test_last_non_null_matches_brute_force(spark, rows, include_current):
    data = _with_order(rows)
    df = spark.createDataFrame(data, "k string, t int, i int, v int").withColumn("b", F.floor(F.col("t") / 5))
    got = {r.i: r.last for r in last_non_null(df, ["k"], ["t", "i"], "b", "v", "last", include_current).collect()}
    want = {}
    by_key = defaultdict(list)
    for k, t, i, v in sorted(data, key=lambda r: (r[1], r[2])):
        by_key[k].append((i, v))
    for seq in by_key.values():
        seen = None
        for i, v in seq:
            if include_current and v is not None:
                seen = v
            want[i] = seen
            if not include_current and v is not None:
                seen = v
    assert got == want


@SETTINGS
@given(ROWS, st.integers(min_value=1, max_value=5))
def test_rank_within_matches_sorting(spark, rows, parts):
    data = _with_order(rows)
    df = spark.createDataFrame(data, "k string, t int, i int, v int")
    got = {r.i: r.rank for r in rank_within(df, ["k"], [F.desc("t"), "i"], num_partitions=parts).collect()}
    want = {}
    by_key = defaultdict(list)
    for k, t, i, v in data:
        by_key[k].append((t, i))
    for seq in by_key.values():
        for pos, (t, i) in enumerate(sorted(seq, key=lambda r: (-r[0], r[1])), start=1):
            want[i] = pos
    assert got == want


def test_frequent_items_error_bound(spark):
    rng = random.Random(3)
    rows = []
    for day in range(3):
        for _ in range(20000):
            item = f"t{int(rng.paretovariate(1.1)) % 5000}"
            rows.append((day, item, rng.randint(1, 20)))
    df = spark.createDataFrame(rows, "d int, item string, w long").repartition(6)
    est = {(r.d, r.item): r.est for r in frequent_items(df, "d", "item", "w", capacity=50).collect()}
    exact = Counter()
    totals = Counter()
    for d, item, w in rows:
        exact[(d, item)] += w
        totals[d] += w
    for (d, item), e in est.items():
        assert exact[(d, item)] - totals[d] / 51 <= e <= exact[(d, item)]
    for d in range(3):
        top = max((v, k) for k, v in exact.items() if k[0] == d)[1]
        assert top in est
