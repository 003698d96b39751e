"""Small hand-built inputs with odd rows, checked against values worked out by hand."""

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F
from cumulus.operators.graph import pagerank
from cumulus.plans import catalog, changelog, lookups, metrics, ngrams as ngram_plans, pageviews, social
from tests.tables import write_tables

FILE = "pagecounts-20241105-010000"
UTC = dt.timezone.utc


def _page_log(lines):
    return [(FILE, line) for line in lines]


@pytest.fixture()
def page_folder(spark, scratch):
    lines = [
        "en Apple 5 100", "en Apple 5 100", "en Apple 5 200",
        "de Apple 5 1", "EN Apple 5 1", "en.b Apple 5 1",
        "en Talk:Apple 5 1", "en A.jpg 5 1", "en apple 5 1", "en Main_Page 5 1", "en 404_error/ 5 1",
        "en Talk%3AApple 5 1", "en A.TXT 5 1", "en A.jpeg 5 1", "en 1984 5 1", "en éclair 5 1",
        "en Help 5 1", "en PNG 5 1",
        "en Three 5", "en Five 5 1 1",
        "en  5 1", "en Bad x 1",
        "  en Padded 7 1\r", "",
        "en Big 10000 1", "en Bigger 10001 1", "en Big_(film) 300 1",
    ]
    rows = _page_log(lines) + [("pagecounts-latest", "en Apple 1 1"), ("pagecounts-20241131-000000", "en Apple 1 1")]
    return write_tables(spark, scratch, page_log=rows)


def test_monthly_and_hourly_presets(spark, page_folder):
    daily = {r.title: r.views for r in pageviews.daily_article_views_frame(spark, page_folder).collect()}
    assert daily["Apple"] == 15
    for title in ["Talk%3AApple", "A.TXT", "A.jpeg", "1984", "éclair", "Help", "PNG", "Padded"]:
        assert title in daily, title
    for title in ["Talk:Apple", "A.jpg", "apple", "Main_Page", "404_error/", "Three", "Five", "", "Bad"]:
        assert title not in daily, title

    ranking = pageviews.hourly_article_ranking(spark, page_folder).where(F.col("log_file") == FILE).collect()
    titles = [r.title for r in sorted(ranking, key=lambda r: r.pos)]
    assert titles.count("Apple") == 2
    assert "Help" not in titles and "PNG" not in titles
    assert "Three" in titles and "Five" in titles
    assert [r.pos for r in sorted(ranking, key=lambda r: r.pos)] == list(range(1, len(ranking) + 1))
    views = [r.views for r in sorted(ranking, key=lambda r: r.pos)]
    assert views == sorted(views)


def test_hourly_counts_and_thresholds(spark, page_folder):
    over = {r.log_file: r.over_10k for r in pageviews.hourly_articles_over_10k(spark, page_folder).collect()}
    assert over[FILE] == 1  # 10,000 itself is not above the threshold
    film = {r.log_file: r.max_views for r in pageviews.hourly_max_film_views(spark, page_folder).collect()}
    assert film[FILE] == 300
    top = {r.log_file: (r.title, r.views) for r in pageviews.hourly_top_article(spark, page_folder).collect()}
    assert top[FILE] == ("Bigger", 10001)
    raw = {r.log_file: r.lines for r in pageviews.hourly_raw_line_count(spark, page_folder).collect()}
    assert sum(raw.values()) == 29 and raw["pagecounts-latest"] == 1
    parsed = pageviews.page_log_parse_frames(spark, page_folder)
    assert parsed[0].count() + parsed[1].count() == 29
    reasons = {r.line: r.reason for r in parsed[1].collect()}
    assert reasons["en Apple 1 1"] == "no_file_date"
    assert reasons["en Three 5"] == "field_count"
    assert reasons["en Bad x 1"] == "bad_views"


def _song(track, artist, year=2000, title="t", release="r", artist_id=None, duration=100.0):
    return (track, title, "S" + track, release, artist_id or "A" + artist.lower(), "", artist, duration, 0.5, 0.5, year)


def test_sales_rankings(spark, scratch):
    songs = [_song("T1", "Ann"), _song("T2", "Bo"), _song("T3", "BO")]
    day = dt.date(2024, 11, 1)
    sales = [("T1", day, 40), ("T1", day, 40), ("T2", day, 70), ("T3", day, 20), ("T9", day, 999), ("T2", day, None)]
    folder = write_tables(spark, scratch, songs=songs, track_sales=sales)
    assert catalog.top_single_sale_artist(spark, folder).collect()[0].artist_name == "Bo"
    assert catalog.top_artist_by_sales(spark, folder).collect()[0].artist_name == "Ann"
    folded = catalog.top_artist_by_sales_folded(spark, folder).collect()[0]
    assert (folded.artist_key, folded.total_sales) == ("bo", 90)
    per = {r.artist_name: (r.total_sales, r.sales_rows) for r in catalog.sales_by_artist(spark, folder).collect()}
    assert per["Bo"] == (70, 2)


def test_nth_year_artist_and_hits(spark, scratch):
    songs = []
    for year, n in [(2001, 5), (2002, 4), (2003, 3), (2004, 2), (0, 1)]:
        songs += [_song(f"Y{year}_{i}", "Any", year=year) for i in range(n)]
    songs += [_song("C1", "Ann", artist_id="AR3", year=0), _song("C2", "Ann & Bo", artist_id="AR3", year=None)]
    songs += [_song(f"D{i}", "Cy", artist_id="AR1", year=0) for i in range(20)]
    songs += [_song("H1", "Hit", year=0)]
    day = dt.date(2024, 11, 1)
    sales = [("H1", day, 60), ("H1", day, 70), ("H1", day, 50)]
    sales += [(f"Y2001_{i}", day, 51) for i in range(5)] + [(f"D{i}", day, 51) for i in range(4)]
    folder = write_tables(spark, scratch, songs=songs, track_sales=sales)
    assert catalog.third_year_by_songs(spark, folder).collect()[0].year == 2003
    third = catalog.third_artist_by_songs(spark, folder).collect()[0]
    assert (third.artist_id, third.artist_name, third.songs) == ("AR3", "Ann", 2)
    rows = catalog.third_artist_by_hit_rows(spark, folder).collect()[0]
    assert (rows.artist_name, rows.hits) == ("Hit", 2)
    hit_songs = {r.artist_name: r.hit_songs for r in catalog._per_track_with_artist(spark, folder)
                 .groupBy("artist_name").agg(F.count_if(F.col("total") > 50).alias("hit_songs")).collect()}
    assert hit_songs["Hit"] == 1


def test_search_case_and_accents(spark, scratch):
    songs = [_song("T1", "The Beatles"), _song("T2", "the beatles"), _song("T3", "Thé Beatles"),
             _song("T4", "x", title=None, release=None)]
    folder = write_tables(spark, scratch, songs=songs)
    exact = {r.track_id for r in catalog.song_search_case_sensitive(spark, folder, needle="The Beatles").collect()}
    loose = {r.track_id for r in catalog.song_search_ignore_case(spark, folder, needle="The Beatles").collect()}
    assert exact == {"T1"} and loose == {"T1", "T2"}


def test_friend_lists_sort_as_strings(spark, scratch):
    folder = write_tables(
        spark, scratch,
        friend_links=[(1, 2), (1, 10), (1, 2)],
        api_requests=[(1, dt.datetime(2024, 11, 1, tzinfo=UTC), "c", "/friends", 1, None, None, None),
                      (2, dt.datetime(2024, 11, 1, tzinfo=UTC), "c", "/friends", 2, None, None, None),
                      (3, dt.datetime(2024, 11, 1, tzinfo=UTC), "c", "/friends", None, None, None, None)],
    )
    got = {r.request_id: r.friends for r in social.friend_list_lookup(spark, folder).collect()}
    assert got == {1: ["10", "2", "2"], 2: [], 3: []}


def test_next_word_denominator_and_orders(spark, scratch):
    lines = ["a z"] * 15 + [f"a {w}" for w in "bcdef" for _ in range(3)] + ["a y"] * 2
    folder = write_tables(spark, scratch, text_lines=[(i, line) for i, line in enumerate(lines)])
    by_count = {r.word: r.probability for r in ngram_plans.next_word_model(spark, folder).where("phrase = 'a'").collect()}
    assert by_count == pytest.approx({"z": 0.5, "b": 0.1, "c": 0.1, "d": 0.1, "e": 0.1})
    by_word = {r.word: r.probability for r in
               ngram_plans.next_word_model_alphabetical(spark, folder).where("phrase = 'a'").collect()}
    assert by_word == pytest.approx({w: 0.1 for w in "bcdef"})


def test_pagerank_one_step_and_sum(spark):
    edges = spark.createDataFrame([(1, 2), (1, 3), (2, 3), (2, 3)], "src long, dst long")
    ranks = {r.node: r.rank for r in pagerank(edges, iterations=1).collect()}
    assert ranks[1] == pytest.approx(0.144444, abs=1e-6)
    assert ranks[2] == pytest.approx(0.286111, abs=1e-6)
    assert ranks[3] == pytest.approx(0.569444, abs=1e-6)
    ten = pagerank(edges).agg(F.sum("rank")).collect()[0][0]
    assert ten == pytest.approx(1.0)


def test_alarm_runs_break_at_gaps(spark, scratch):
    base = dt.datetime(2024, 11, 1, 0, 0, tzinfo=UTC)
    averages = {0: 90, 1: 95, 2: 91, 3: 92, 4: 70, 5: 60, 7: 50}
    rows = [("CPUUtilization", "web", "i1", base + dt.timedelta(minutes=m, seconds=5), float(v))
            for m, v in averages.items()]
    rows.append(rows[0])  # an exact copy counts once
    rows.append(("CPUUtilization", "web", "i2", base + dt.timedelta(minutes=0, seconds=9), None))
    folder = write_tables(spark, scratch, server_metrics=rows)
    got = {(int((r.period_start - base.replace(tzinfo=None)).total_seconds() // 60)
            if r.period_start.tzinfo is None else int((r.period_start - base).total_seconds() // 60), r.alarm)
           for r in metrics.cpu_threshold_alarms(spark, folder).collect()}
    assert got == {(2, "high"), (3, "high"), (5, "low")}


def test_health_states(spark, scratch):
    base = dt.datetime(2024, 11, 1, 0, 59, tzinfo=UTC)  # the run crosses an hour boundary
    values = [0, 0, 1, 1, 1, 1, 1]
    rows = [("StatusCheckFailed", "web", "i1", base + dt.timedelta(seconds=20 * i), float(v))
            for i, v in enumerate(values)]
    folder = write_tables(spark, scratch, server_metrics=rows)
    states = [r.state for r in sorted(metrics.instance_health_state(spark, folder).collect(), key=lambda r: r.ts)]
    assert states == [None, "healthy", "healthy", "healthy", "healthy", "healthy", "unhealthy"]


def test_neighbour_and_range_widths(spark, scratch):
    when = dt.datetime(2024, 11, 1, tzinfo=UTC)
    folder = write_tables(
        spark, scratch,
        detail_records=[(k, f"d{k}") for k in range(1, 101)],
        api_requests=[(1, when, "c", "/detail", None, None, 5, None), (2, when, "c", "/detail", None, None, 50, None),
                      (3, when, "c", "/range", None, None, 10, 12), (4, when, "c", "/range", None, None, 12, 10),
                      (5, when, "c", "/range", None, None, None, 12), (6, when, "c", "/range", None, None, -5, 10**12)],
    )
    near = {r.request_id: r.n for r in lookups.key_neighbour_fetch(spark, folder).groupBy("request_id")
            .agg(F.count(F.lit(1)).alias("n")).collect()}
    assert near == {1: 37, 2: 65}
    ranges = {r.request_id: r.n for r in lookups.key_range_lookup(spark, folder).groupBy("request_id")
              .agg(F.count(F.lit(1)).alias("n")).collect()}
    assert ranges == {3: 3, 6: 100}


def test_reads_see_latest_earlier_put(spark, scratch):
    t = dt.datetime(2024, 11, 1, tzinfo=UTC)
    ops = [(1, t, "a", "get", "stray"), (2, t, "a", "put", "1"), (3, t, "b", "put", "9"), (4, t, "a", "get", None),
           (5, t, "a", "PUT", "x"), (6, t, "a", "put", "2"), (7, t, "a", "get", None), (8, t, "a", "delete", None),
           (9, t, "b", "put", ""), (10, t, "b", "get", None)]
    folder = write_tables(spark, scratch, kv_ops=list(reversed(ops)))
    reads = {r.seq: r.v for r in changelog.kv_resolve_reads(spark, folder).collect()}
    assert reads == {1: None, 4: "1", 7: "2", 10: ""}
    latest = {r.k: (r.v, r.seq) for r in changelog.kv_latest_values(spark, folder).collect()}
    assert latest == {"a": ("2", 6), "b": ("", 9)}


def test_page_log_parse_of_an_empty_log(spark, sf0001, scratch):
    data = os.path.join(scratch, "empty")
    spark.read.parquet(f"{sf0001}/page_log.parquet").limit(0).write.parquet(os.path.join(data, "page_log.parquet"))
    out = os.path.join(scratch, "parsed")
    typed = pageviews.page_log_parse(spark, data, out_dir=out)
    assert typed.columns == ["log_file", "day", "project", "title", "views", "bytes"]
    assert typed.count() == 0 and pageviews.page_log_quarantine(spark, out).count() == 0
