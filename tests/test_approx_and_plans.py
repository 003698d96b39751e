"""Error bounds of the approximate queries, plan shapes, and writer round trips."""

import datetime as dt
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from cumulus.functions import pagecounts as pc
from cumulus.plans import catalog, lookups, metrics, metrics_sql, ngrams, pageviews, pageviews_sql, social
from cumulus.sources import loaders, writers
from tests.oracle import duckdb_rows


def test_distinct_titles_within_five_percent(spark, sf001):
    approx = {r.day: r.approx_titles for r in pageviews.approx_daily_distinct_titles(spark, sf001).collect()}
    _, exact_rows = duckdb_rows(pageviews_sql.EXACT_DAILY_DISTINCT_TITLES_SQL, sf001)
    exact = dict(exact_rows)
    assert set(approx) == set(exact)
    close = sum(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
    assert close >= 0.95 * len(exact)


def test_top_titles_within_bounds(spark, sf001):
    daily = pageviews.daily_article_views_frame(spark, sf001).collect()
    by_day = {}
    for r in daily:
        by_day.setdefault(r.day, {})[r.title] = r.views
    top = pageviews.approx_top_titles_daily(spark, sf001).collect()
    assert {r.day for r in top} == set(by_day)
    for day, views in by_day.items():
        rows = sorted((r for r in top if r.day == day), key=lambda r: r.rank)
        total = sum(views.values())
        tenth = sorted(views.values(), reverse=True)[: 10][-1]
        assert [r.rank for r in rows] == list(range(1, min(10, len(views)) + 1))
        for r in rows:
            assert abs(r.approx_views - views[r.title]) <= 0.01 * total
            assert views[r.title] >= tenth - 0.01 * total
        assert [r.approx_views for r in rows] == sorted((r.approx_views for r in rows), reverse=True)


def test_percentiles_within_rank_error(spark, sf001):
    got = {(r.fleet, r.hour_start): r for r in metrics.cpu_percentiles_by_fleet(spark, sf001).collect()}
    cols, rows = duckdb_rows(
        metrics_sql._CLEAN + """
        SELECT fleet, date_trunc('hour', ts) AS hour_start, list(value ORDER BY value) AS vals
        FROM clean WHERE metric = 'CPUUtilization' GROUP BY ALL""",
        sf001,
    )
    assert len(rows) == len(got)
    for fleet, hour, vals in rows:
        row = got[(fleet, hour.replace(tzinfo=None) if hour.tzinfo else hour)]
        assert row.readings == len(vals)
        for q, value in ((0.5, row.p50), (0.95, row.p95)):
            lo = vals[max(0, int((q - 0.01) * len(vals)) - 1)]
            hi = vals[min(len(vals) - 1, int((q + 0.01) * len(vals)))]
            assert lo <= value <= hi


def test_single_pattern_equals_separate_rules(spark):
    titles = ["Talk:Apple", "Talk", "Help", "PNG", "A.png", "A.PNG", "A.jpeg", "apple", "Main_Page", "Search",
              "404_error/", "Talk%3AApple", "1984", "éclair", "User_talk:X", "Portal:", "x.ico", "Y.ICO", "Ok"]
    df = spark.createDataFrame([(t,) for t in titles], "title string")
    for bare in (False, True):
        rule = (
            pc.in_namespace(F.col("title"), match_bare=bare) | pc.has_suffix(F.col("title"), match_bare=bare)
            | pc.starts_lowercase(F.col("title")) | pc.is_boilerplate(F.col("title"))
        )
        rows = df.select(rule.alias("a"), F.col("title").rlike(pc.excluded_title_pattern(bare)).alias("b")).collect()
        assert all(r.a == r.b for r in rows), bare


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_on_the_jvm_and_avoid_nested_loops(spark, sf001):
    for name, df in {
        "daily": pageviews.daily_article_views_frame(spark, sf001),
        "range": lookups.key_range_lookup(spark, sf001),
        "neighbours": lookups.key_neighbour_fetch(spark, sf001),
        "timeline": social.friend_timeline(spark, sf001),
        "model": ngrams.next_word_model(spark, sf001),
    }.items():
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name
        assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan, name


def test_top_k_limits_before_the_shuffle(spark, sf001):
    plan = _plan(ngrams.top_ngrams(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_filters_reach_the_scan(spark, sf001):
    plan = _plan(catalog.artist_total_sales(spark, sf001))
    assert "PushedFilters: [IsNotNull(artist_id), EqualTo(artist_id," in plan


def test_delimited_round_trip(spark, scratch):
    rows = [("a,b", 1, None), ('q"uote', 2, 3.5)]
    df = spark.createDataFrame(rows, "s string, n bigint, x double")
    path = os.path.join(scratch, "tsv")
    writers.write_delimited(df, path)
    back = loaders.load_delimited(spark, path, "s string, n bigint, x double", os.path.join(scratch, "table"), "\t").collect()
    assert sorted(tuple(r) for r in back) == sorted(rows, key=str)


def test_monthly_report_lines(spark, sf0001, scratch):
    popular = pageviews.monthly_popular_articles(spark, sf0001)
    path = os.path.join(scratch, "report")
    pageviews.write_monthly_report(popular, path)
    lines = [r.value for r in spark.read.text(path).collect()]
    assert len(lines) == popular.count() > 0
    for line in lines:
        fields = line.split("\t")
        assert len(fields) == 32
        assert int(fields[0]) == sum(int(cell.split(":")[1]) for cell in fields[2:])
        assert fields[2].startswith("20241101:") and fields[-1].startswith("20241130:")


def test_json_documents_keep_nulls(spark, sf001):
    docs = social.to_json_documents(social.photo_lookup(spark, sf001)).collect()
    assert docs and all('"photo_time":' in d.json and '"url":' in d.json for d in docs)


def test_layouts_are_range_ordered(spark, sf001, scratch):
    out = os.path.join(scratch, "songs")
    catalog.songs_duration_layout(spark, sf001, out_dir=out)
    files = sorted(f for f in os.listdir(out) if f.endswith(".parquet"))
    bounds = []
    for name in files:
        con = duckdb.connect()
        lo, hi = con.execute(f"SELECT min(duration), max(duration) FROM '{os.path.join(out, name)}'").fetchone()
        if lo is not None:
            bounds.append((lo, hi))
    assert all(a[1] <= b[0] for a, b in zip(bounds, bounds[1:]))


def test_bucketed_sales_join_without_shuffle(spark, sf001, scratch):
    sales = catalog.sales_bucketed_layout(spark, sf001, out_dir=os.path.join(scratch, "sales"))
    plan = _plan(sales.groupBy("track_id").agg(F.sum("sales_count")))
    assert "Exchange hashpartitioning" not in plan
    assert sales.count() == spark.read.parquet(f"{sf001}/track_sales.parquet").count()


def test_page_log_parse_keeps_every_row(spark, sf0001, scratch):
    out = os.path.join(scratch, "parsed")
    typed = pageviews.page_log_parse(spark, sf0001, out_dir=out)
    quarantine = pageviews.page_log_quarantine(spark, out)
    total = spark.read.parquet(f"{sf0001}/page_log.parquet").count()
    assert typed.count() + quarantine.count() == total
    assert quarantine.where("line IS NULL OR reason IS NULL").count() == 0
    assert os.path.isdir(os.path.join(out, "status=typed", "day=2024-11-01"))
    want_typed, want_quarantine = pageviews.page_log_parse_frames(spark, sf0001)
    assert typed.exceptAll(want_typed).count() == 0 and want_typed.exceptAll(typed).count() == 0
    assert quarantine.exceptAll(want_quarantine).count() == 0 and want_quarantine.exceptAll(quarantine).count() == 0


@pytest.mark.parametrize("day", [dt.date(2024, 11, 1)])
def test_written_daily_table_is_partitioned(spark, sf0001, scratch, day):
    out = os.path.join(scratch, "daily")
    pageviews.daily_article_views(spark, sf0001, out_dir=out)
    assert os.path.isdir(os.path.join(out, f"day={day.isoformat()}"))


def test_raw_pagecount_files_round_trip(spark, scratch):
    from cumulus.sources.raw import read_pagecount_files

    folder = os.path.join(scratch, "raw")
    os.makedirs(folder)
    with open(os.path.join(folder, "pagecounts-20241102-130000"), "w") as handle:
        handle.write("en Apple 5 100\nen Pear 3 1\r\n\n")
    rows = read_pagecount_files(spark, folder).collect()
    assert {r.log_file for r in rows} == {"pagecounts-20241102-130000"}
    parsed = pc.parse_lines(read_pagecount_files(spark, folder)).where(F.col("views").isNotNull()).collect()
    assert {(r.title, r.views, r.day) for r in parsed} == {("Apple", 5, dt.date(2024, 11, 2)), ("Pear", 3, dt.date(2024, 11, 2))}


def test_star_aggregate_matches_statement(spark, sf0001):
    from cumulus.operators.star import star_aggregate
    from tests.oracle import assert_same_rows

    def t(name):
        return spark.read.parquet(f"{sf0001}/{name}.parquet")

    orders = t("orders").withColumnRenamed("o_orderkey", "l_orderkey").withColumnRenamed("o_custkey", "c_custkey")
    customer = t("customer").withColumnRenamed("c_nationkey", "n_nationkey")
    nation = t("nation").withColumnRenamed("n_regionkey", "r_regionkey")
    result = star_aggregate(
        t("lineitem"),
        [(orders, "l_orderkey"), (customer, "c_custkey"), (nation, "n_nationkey"), (t("region"), "r_regionkey")],
        ["r_name", "n_name"],
        [F.sum(F.col("l_extendedprice") * (1 - F.col("l_discount"))).alias("revenue"),
         F.count(F.lit(1)).alias("lines")],
        where=F.col("l_shipdate") >= F.lit("1995-01-01").cast("date"),
    )
    assert_same_rows(result, """
        SELECT r_name, n_name, sum(l_extendedprice * (1 - l_discount)) AS revenue, count(*) AS lines
        FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN customer ON o_custkey = c_custkey
        JOIN nation ON c_nationkey = n_nationkey JOIN region ON n_regionkey = r_regionkey
        WHERE l_shipdate >= DATE '1995-01-01' GROUP BY r_name, n_name""", sf0001)


def test_key_range_reaches_the_scan(spark, sf001, scratch):
    out = os.path.join(scratch, "records")
    lookups.detail_records_key_layout(spark, sf001, out_dir=out)
    df = lookups.key_range(spark.read.parquet(out), "record_key", 100, 140)
    assert "PushedFilters: [IsNotNull(record_key), GreaterThanOrEqual(record_key,100)" in _plan(df)
    assert {r.record_key for r in df.collect()} <= set(range(100, 141))


def test_model_rows_round_trip(spark, sf0001, scratch):
    model = ngrams.next_word_model(spark, sf0001)
    path = os.path.join(scratch, "model")
    ngrams.write_model(model, path)
    stored = {r.phrase: r.words for r in spark.read.parquet(path).collect()}
    expected = {}
    for r in model.collect():
        expected.setdefault(r.phrase, {})[r.word] = r.probability
    assert stored == expected and all(len(w) <= 5 for w in stored.values())
