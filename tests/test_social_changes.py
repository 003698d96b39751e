"""Friend suggestions with a very popular account, and timelines that follow changes through stops."""

import os
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from cumulus.plans import social, social_sql
from cumulus.streaming import sinks, timeline_stream
from tests.oracle import assert_same_rows
from tests.test_streams import _split, _stop_in_last_batch


@pytest.mark.parametrize("followers", [7, 10_000])
def test_suggestions_with_an_account_that_a_third_follows(spark, followers):
    rng = random.Random(6)
    links = {(u, 1) for u in range(300) if rng.random() < 0.4} | {(rng.randrange(300), rng.randrange(300)) for _ in range(1500)}
    links |= {(1, u) for u in range(40, 80)}
    follows = {}
    for a, b in links:
        if a != b:
            follows.setdefault(a, set()).add(b)
    expected = []
    for user, own in follows.items():
        mutual = Counter(c for f in own for c in follows.get(f, ()) if c != user and c not in own)
        best = sorted(mutual.items(), key=lambda x: (-x[1], x[0]))[:10]
        expected += [(user, rank, friend, n) for rank, (friend, n) in enumerate(best, 1)]
    df = spark.createDataFrame(sorted(links) * 2, "src bigint, dst bigint")
    assert sorted(map(tuple, social.suggest_friends(df, followers=followers).collect())) == sorted(expected)


@pytest.mark.parametrize("merge_every", [2, 50])
def test_timeline_follows_changes_through_a_stop(spark, sf0001, scratch, monkeypatch, merge_every):
    """Events come in three files with no order in time, and the job stops within a micro-batch."""
    monkeypatch.setattr(sinks, "MERGE_EVERY", merge_every)
    staging, base = os.path.join(scratch, "staging"), os.path.join(scratch, "data")
    files = {}
    for name in ("follow_events", "photo_events"):
        os.makedirs(os.path.join(staging, name))
        os.makedirs(os.path.join(base, f"{name}.parquet"))
        files[name] = _split(os.path.join(sf0001, f"{name}.parquet"), os.path.join(staging, name), 3)
    for name in ("friend_links", "photos", "members"):
        pq.write_table(pq.read_table(os.path.join(sf0001, f"{name}.parquet")), os.path.join(base, f"{name}.parquet"))
    out = os.path.join(scratch, "job")

    def arrive(numbers):
        for name, paths in files.items():
            for i in numbers:
                os.link(paths[i], os.path.join(base, f"{name}.parquet", os.path.basename(paths[i])))

    arrive([0, 1])
    timeline_stream.friend_timeline_incremental(spark, base, out_dir=out, max_files_per_trigger=1)
    _stop_in_last_batch(out)
    arrive([2])
    result = timeline_stream.friend_timeline_incremental(spark, base, out_dir=out, max_files_per_trigger=1)
    assert_same_rows(result, social_sql.FRIEND_TIMELINE_INCREMENTAL_SQL, sf0001)
    # nothing new: the same again
    assert timeline_stream.friend_timeline_incremental(spark, base, out_dir=out).count() == result.count()
