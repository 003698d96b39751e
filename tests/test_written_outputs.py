"""Hand-worked cases for written outputs and for inputs at the edge of their ranges."""

import datetime as dt
import glob
import json
import os

from pyspark.sql import functions as F

from cumulus.operators.bandjoin import range_join
from cumulus.plans import catalog, changelog, lookups, ngrams, pageviews, social
from cumulus.sources import writers
from cumulus.sources.raw import read_lines, read_pagecount_files
from cumulus.streaming.sinks import StreamTable
from tests.tables import write_tables

TS = dt.datetime(2024, 11, 5, 1, 0)
FILE = "pagecounts-20241105-010000"


def lines(*path):
    return sorted(line for f in glob.glob(os.path.join(*path, "*.txt")) for line in open(f, encoding="utf-8", newline="").read().split("\n") if line)


def request(i, route, user=None, credential=None, key=None, end=None):
    return (i, TS, "10.0.0.1", route, user, credential, key, end)


def test_ranges_far_apart_over_sparse_keys(spark):
    low, high = -(2**63), 2**63 - 1
    keys = [low, -(2**40), -65, -1, 0, 63, 64, 5000, 2**40 + 3, high]
    ranges = [(1, low, high), (2, -70, 70), (3, 64, 64), (4, 5, 1), (5, None, 3), (6, 60, 2**41), (7, 2**41, high), (8, low, -2)]
    out = range_join(
        spark.createDataFrame(ranges, "id int, lo bigint, hi bigint"), "lo", "hi",
        spark.createDataFrame([(k, str(k)) for k in keys] + [(None, "x")], "k bigint, v string"), "k",
    )
    expected = sorted((i, k) for i, lo, hi in ranges if lo is not None for k in keys if lo <= k <= hi)
    assert sorted((r.id, r.k) for r in out.collect()) == expected


def test_neighbours_at_the_ends_of_the_key_type(spark, scratch):
    high = 2**63 - 1
    base = write_tables(spark, scratch, detail_records=[(high - 5, "a"), (-high, "b"), (7, "c")],
                        api_requests=[request(1, "/detail", key=high - 1), request(2, "/detail", key=-(2**63)), request(3, "/detail", key=9)])
    assert sorted((r.request_id, r.detail) for r in lookups.key_neighbour_fetch(spark, base).collect()) == [(1, "a"), (2, "b"), (3, "c")]


def test_titles_that_end_in_a_line_separator_stay(spark, scratch):
    log = [(FILE, f"en {t} 5 1") for t in ("Foo.jpg ", "Main_Page\u0085", "Foo.jpg", "Main_Page")] + [(FILE, "en Bar 5\n 1")]
    base = write_tables(spark, scratch, page_log=log)
    assert sorted(r.title for r in pageviews.daily_article_views_frame(spark, base).collect()) == ["Foo.jpg ", "Main_Page\u0085"]


def test_a_member_called_unauthorized_sees_photos(spark, scratch):
    # made-up members and credentials
    base = write_tables(
        spark, scratch, members=[(1, "pw", "Unauthorized"), (2, "x", "Bo")], friend_links=[(1, 2), (1, 2), (3, 2)], photos=[(2, "2024-11-01 00:00:00", "u")],
        api_requests=[request(1, "/timeline", 1, "pw"), request(2, "/timeline", 1, "no"), request(3, "/friends", 1), request(4, "/friends", 9), request(5, "/photo", 2), request(6, "/photo", 1)],
    )
    photos = {r.request_id: [p.name for p in r.photos] for r in social.friend_timeline(spark, base).collect()}
    assert photos == {1: ["Bo"], 2: []}

    social.friend_list_lookup(spark, base, f"{scratch}/friends")
    assert [json.loads(x) for x in lines(scratch, "friends/json")] == [
        {"request_id": 3, "user_id": 1, "friends": ["2", "2"]}, {"request_id": 4, "user_id": 9, "friends": []}]
    social.photo_lookup(spark, base, f"{scratch}/photo")
    assert [json.loads(x) for x in lines(scratch, "photo/json")] == [
        {"request_id": 5, "user_id": 2, "photo_time": "2024-11-01 00:00:00", "url": "u"}, {"request_id": 6, "user_id": 1, "photo_time": None, "url": None}]
    social.friend_adjacency_lists(spark, base, f"{scratch}/lists")
    assert lines(scratch, "lists/text") == ["1\t2 2", "3\t2"]


def test_rankings_are_written_by_log_file(spark, scratch):
    other = "pagecounts-20241105-020000"
    base = write_tables(spark, scratch, page_log=[(FILE, "en B 5 1"), (FILE, "en A 9 1"), (FILE, "en C 5 1"), (other, "en D 1 1")])
    pageviews.hourly_article_ranking(spark, base, f"{scratch}/out")
    assert lines(scratch, f"out/files/log_file={FILE}") == ["A\t9", "B\t5", "C\t5"] and lines(scratch, f"out/files/log_file={other}") == ["D\t1"]


def test_sales_and_ngrams_are_exported(spark, scratch):
    song = ("t1", "Title", "s", "r", "a", "m", "Artist", 1.5, 0.5, 0.25, 1999)
    base = write_tables(spark, scratch, songs=[song], track_sales=[("t1", dt.date(2024, 11, 1), 3), ("t2", dt.date(2024, 11, 1), 9)], text_lines=[(i, "red red fox") for i in range(3)])
    catalog.song_sales_join(spark, base, f"{scratch}/sales")
    assert lines(scratch, "sales/csv") == ["t1,2024-11-01,3,Title,s,r,a,m,Artist,1.5,0.5,0.25,1999"]
    assert [tuple(r) for r in catalog.top_single_sale_artist(spark, base).collect()] == [("Artist", 3)]
    ngrams.ngram_counts(spark, base, f"{scratch}/grams")
    assert lines(scratch, "grams/text") == ["fox\t3", "red\t6", "red fox\t3", "red red\t3", "red red fox\t3"]
    ngrams.next_word_model(spark, base, f"{scratch}/words")
    assert {r.phrase: r.words for r in spark.read.parquet(f"{scratch}/words/model").collect()} == {"red": {"red": 0.5, "fox": 0.5}, "red red": {"fox": 1.0}}


def test_current_values_survive_later_runs(spark, scratch):
    put = lambda seq, k, v: (seq, TS, k, "put", v)
    first = write_tables(spark, f"{scratch}/1", kv_ops=[put(1, "a", "x"), put(5, "b", "new")])
    second = write_tables(spark, f"{scratch}/2", kv_ops=[put(2, "a", "y"), put(3, "b", "old"), put(6, "c", None)])
    changelog.kv_latest_values(spark, first, f"{scratch}/values")
    out = changelog.kv_latest_values(spark, second, f"{scratch}/values")
    assert sorted(tuple(r) for r in out.collect()) == [("a", "y", 2), ("b", "new", 5), ("c", None, 6)]


def test_reports_start_from_hourly_files(spark, scratch):
    text = "en Apple 60000 1\nen Apple 50000 1\nen Pear 5 1\nbad line\n"
    os.makedirs(f"{scratch}/logs")
    with open(f"{scratch}/logs/{FILE}", "w", encoding="utf-8") as file:
        file.write(text)
    base = write_tables(spark, scratch, page_log=[(FILE, line) for line in text.splitlines()])
    log = read_pagecount_files(spark, f"{scratch}/logs")
    popular = pageviews.popular_articles(log).collect()
    assert [(r.title, r.total, len(r.series)) for r in popular] == [("Apple", 110_000, 30)] and popular == pageviews.monthly_popular_articles(spark, base).collect()
    parsed = pageviews.write_parsed_log(log, f"{scratch}/a").collect()
    assert sorted(parsed) == sorted(pageviews.page_log_parse(spark, base, f"{scratch}/b").collect()) and len(parsed) == 3


def test_a_common_value_spans_several_files(spark, scratch):
    songs = spark.range(4000).select(F.lit(2.5).alias("duration"), F.col("id").cast("string").alias("track_id"))
    writers.write_sorted(songs, f"{scratch}/songs", "duration", "track_id", 8)
    assert len(glob.glob(f"{scratch}/songs/*.parquet")) >= 6


def test_typed_phrases_get_the_stored_suggestions(spark, scratch):
    text = [(i, "red fox runs") for i in range(1, 4)] + [(i, "red dog") for i in range(11, 18)] + [(10, "Red fox, red dog"), (20, "red cat")]
    typed = [(1, " RED! "), (2, None), (3, "red... fox"), (4, "12"), (5, "a b c d e")]
    base = write_tables(spark, scratch, text_lines=text, typed_phrases=typed)
    found = {r.request_id: (r.phrase, [tuple(w) for w in r.words]) for r in ngrams.next_word_model_lookup(spark, base).collect()}
    assert found == {1: ("red", [("dog", 8 / 12), ("fox", 4 / 12)]), 2: ("", []), 3: ("red fox", [("runs", 1.0)]), 4: ("", []), 5: ("a b c d e", [])}
    # held out: red>fox, fox>red, red>dog, red>cat; red fox>red, fox red>dog; red fox red>dog
    rows = sorted(tuple(r) for r in ngrams.next_word_model_accuracy(spark, base).collect())
    assert rows == [(1, 4, 4, 1, 2), (2, 2, 1, 0, 0), (3, 1, 0, 0, 0), (4, 0, 0, 0, 0)]


def test_days_merge_into_current_values(spark, scratch):
    day = lambda d: dt.datetime(2024, 11, d, 23, 59, tzinfo=dt.timezone.utc)
    ops = [(1, day(1), "a", "put", "x"), (9, day(1), "b", "put", "late"), (3, day(2), "a", "put", "x"), (4, day(2), "b", "put", "old"), (5, day(2), "c", "put", None), (6, day(3), "c", "get", None), (7, day(4), "a", "put", ""), (8, day(4), "a", "PUT", "no")]
    base = write_tables(spark, scratch, kv_ops=ops)
    out = changelog.kv_daily_merge(spark, base, f"{scratch}/values")
    assert sorted(tuple(r) for r in out.collect()) == [(dt.date(2024, 11, 1), 2, 0, 2), (dt.date(2024, 11, 2), 1, 1, 3), (dt.date(2024, 11, 4), 0, 1, 3)]
    table = StreamTable(spark, f"{scratch}/values", "k string, v string, seq bigint, day date", ("k",), newest="seq")
    assert sorted((r.k, r.v, r.seq) for r in table.rows().collect()) == [("a", "", 7), ("b", "late", 9), ("c", None, 5)]


def test_ngrams_start_from_a_text_file(spark, scratch):
    with open(f"{scratch}/corpus.txt", "w", encoding="utf-8") as file:
        file.write("red fox\nRed dog\n\n")
    counts = ngrams.count_ngrams(ngrams.tokenize(read_lines(spark, f"{scratch}/corpus.txt")))
    assert {r.ngram: r.cnt for r in counts.collect()} == {"red": 2, "fox": 1, "dog": 1, "red fox": 1, "red dog": 1}
