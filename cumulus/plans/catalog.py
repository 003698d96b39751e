"""Song catalogue and sales questions.

``songs`` is the track dimension (one row per ``track_id``); ``track_sales``
is the fact table with several rows per track and day.  Every question joins
sales to songs by exact ``track_id``; sales rows without a song drop and
repeated sales rows stay repeated.

Where a question only needs sums or counts, sales are aggregated per track
(or per track and day) before the join.  The join then moves one row per
track instead of every sales row, and a track holding many sales rows is
combined map-side instead of landing in one task.  Adaptive execution
broadcasts the song side when its measured size is small and falls back to
a sort-merge join with skew splitting when it is not.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cumulus.operators.ranking import nth_row
from cumulus.operators.star import star_aggregate
from cumulus.session import work_path
from cumulus.sources import writers
from cumulus.sources.tables import read_table

NEEDLE = "The Night Owls"
HIT_THRESHOLD = 50
RANK_N = 3
ARTIST_ID = "ARH0TQ7K2Z9000000A"

SALES_COLUMNS = ["track_id", "sale_date", "sales_count"]
SONG_COLUMNS = [
    "track_id", "title", "song_id", "release", "artist_id", "artist_mbid", "artist_name",
    "duration", "artist_familiarity", "artist_hotness", "year",
]


def _songs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "songs")


def _sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "track_sales")


# ---------------------------------------------------------------- joins

def join_sales(songs: DataFrame, sales: DataFrame) -> DataFrame:
    """Every sales row with its song's columns: sales fields first, then the song fields."""
    joined = sales.join(songs, "track_id", "inner")
    return joined.select(*SALES_COLUMNS, *SONG_COLUMNS[1:])


def track_totals(sales: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Sales summed per track (and optional extra keys): ``total``, ``hits`` and ``rows``."""
    keys = ["track_id", *(by or [])]
    return sales.groupBy(*keys).agg(
        F.sum("sales_count").alias("total"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("sales_count") > F.lit(HIT_THRESHOLD)).alias("hits"),
    )


def song_sales_join(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every sales row joined to its song's metadata, written as a table and as comma-separated text."""
    out = out_dir or work_path(spark, "song_sales_join")
    joined = writers.written(join_sales(_songs(spark, base_dir), _sales(spark, base_dir)), f"{out}/table")
    export_song_sales(joined, f"{out}/csv")
    return joined


def export_song_sales(joined: DataFrame, path: str) -> None:
    """Write the joined rows as comma-separated text without header or quoting."""
    writers.write_delimited(joined, path, sep=",")


# ---------------------------------------------------------------- song table questions

def rows_at_max(df: DataFrame, col: str) -> DataFrame:
    """All rows whose ``col`` equals the column's largest non-null value."""
    top = df.agg(F.max(col)).scalar()
    return df.where(F.col(col) == top)


def longest_songs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every track tied for the longest duration."""
    return rows_at_max(_songs(spark, base_dir), "duration").select("track_id", "duration")


def search(df: DataFrame, cols: list[str], text: str, ignore_case: bool = False) -> DataFrame:
    """Rows where any of ``cols`` contains ``text``; NULL fields never match.

    With ``ignore_case`` both sides are lower-cased first; accents still count.
    """
    hit: Column = F.lit(False)
    for c in cols:
        if ignore_case:
            hit = hit | F.coalesce(F.lower(F.col(c)).contains(text.lower()), F.lit(False))
        else:
            hit = hit | F.coalesce(F.col(c).contains(text), F.lit(False))
    return df.where(hit)


def song_search_case_sensitive(spark: SparkSession, base_dir: str, needle: str = NEEDLE) -> DataFrame:
    return search(_songs(spark, base_dir), ["title", "release", "artist_name"], needle).select(*SONG_COLUMNS)


def song_search_ignore_case(spark: SparkSession, base_dir: str, needle: str = NEEDLE) -> DataFrame:
    return search(
        _songs(spark, base_dir), ["title", "release", "artist_name"], needle, ignore_case=True
    ).select(*SONG_COLUMNS)


def artist_song_count(spark: SparkSession, base_dir: str, name: str = NEEDLE) -> DataFrame:
    """Songs whose whole artist name equals ``name`` ignoring case (no trimming)."""
    songs = _songs(spark, base_dir)
    return songs.agg(F.count_if(F.lower("artist_name") == F.lower(F.lit(name))).alias("songs"))


def third_year_by_songs(spark: SparkSession, base_dir: str, n: int = RANK_N) -> DataFrame:
    """The year with the n-th most songs, unknown years (NULL or 0) left out."""
    songs = _songs(spark, base_dir).where(F.col("year").isNotNull() & (F.col("year") != 0))
    per_year = songs.groupBy("year").agg(F.count(F.lit(1)).alias("songs"))
    return nth_row(per_year, [F.desc("songs"), "year"], n)


def third_artist_by_songs(spark: SparkSession, base_dir: str, n: int = RANK_N) -> DataFrame:
    """The artist id with the n-th most songs, named by its smallest spelling."""
    per_artist = _songs(spark, base_dir).groupBy("artist_id").agg(
        F.min("artist_name").alias("artist_name"), F.count(F.lit(1)).alias("songs")
    )
    return nth_row(per_artist, [F.desc("songs"), "artist_id"], n)


# ---------------------------------------------------------------- sales questions

def top_single_sale_artist(spark: SparkSession, base_dir: str) -> DataFrame:
    """Artist on the single largest sales row; ties by artist name, then track."""
    sales = _sales(spark, base_dir)
    # a track's largest row stands for all of them
    songs = _songs(spark, base_dir).select("track_id", "artist_name")
    per_track = sales.groupBy("track_id").agg(F.max("sales_count").alias("sales_count")).where("sales_count IS NOT NULL")
    best = per_track.join(songs, "track_id").orderBy(
        F.desc("sales_count"), "artist_name", "track_id"
    ).limit(1)
    return best.select("artist_name", "sales_count")


def _per_track_with_artist(spark: SparkSession, base_dir: str) -> DataFrame:
    songs = _songs(spark, base_dir).select("track_id", "artist_id", "artist_name")
    return track_totals(_sales(spark, base_dir)).join(songs, "track_id", "inner")


def sales_by_artist_frame(spark: SparkSession, base_dir: str, fold_case: bool = False) -> DataFrame:
    """Total sales and joined row count per artist name (lower-cased with ``fold_case``)."""
    key = F.lower("artist_name").alias("artist_key") if fold_case else F.col("artist_name")
    per_track = _per_track_with_artist(spark, base_dir)
    return per_track.groupBy(key).agg(
        F.sum("total").alias("total_sales"), F.sum("rows").alias("sales_rows")
    )


def sales_by_artist(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales_by_artist_frame(spark, base_dir)


def sales_by_artist_folded(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales_by_artist_frame(spark, base_dir, fold_case=True)


def top_artist_by_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """The artist name with the largest total sales, ties to the smallest name."""
    totals = sales_by_artist_frame(spark, base_dir)
    return nth_row(totals, [F.desc_nulls_last("total_sales"), "artist_name"], 1).select("artist_name", "total_sales")


def top_artist_by_sales_folded(spark: SparkSession, base_dir: str) -> DataFrame:
    """As ``top_artist_by_sales`` with names merged across letter case."""
    totals = sales_by_artist_frame(spark, base_dir, fold_case=True)
    return nth_row(totals, [F.desc_nulls_last("total_sales"), "artist_key"], 1).select("artist_key", "total_sales")


def third_artist_by_hit_rows(spark: SparkSession, base_dir: str, n: int = RANK_N) -> DataFrame:
    """Artist name ranked n-th by sales rows above the threshold."""
    per_artist = _per_track_with_artist(spark, base_dir).groupBy("artist_name").agg(F.sum("hits").alias("hits"))
    return nth_row(per_artist, [F.desc("hits"), "artist_name"], n)


def third_artist_by_hit_songs(spark: SparkSession, base_dir: str, n: int = RANK_N) -> DataFrame:
    """Artist name ranked n-th by tracks whose summed sales exceed the threshold."""
    per_artist = _per_track_with_artist(spark, base_dir).groupBy("artist_name").agg(
        F.count_if(F.col("total") > F.lit(HIT_THRESHOLD)).alias("hit_songs")
    )
    return nth_row(per_artist, [F.desc("hit_songs"), "artist_name"], n)


def artist_total_sales(spark: SparkSession, base_dir: str, artist: str = ARTIST_ID) -> DataFrame:
    """Units sold of one artist's songs; NULL when it has none."""
    tracks = _songs(spark, base_dir).where(F.col("artist_id") == F.lit(artist)).select("track_id")
    sold = _sales(spark, base_dir).join(tracks, "track_id", "left_semi")
    return sold.agg(F.sum("sales_count").alias("total_sales"))


def sales_star_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units, distinct tracks and rows per (artist, sale day).

    Sales are first summed per (track, day); each track then appears at most
    once per (artist, day), so counting rows counts distinct tracks.
    """
    songs = _songs(spark, base_dir).select("track_id", "artist_id")
    per_track_day = track_totals(_sales(spark, base_dir), by=["sale_date"]).join(songs, "track_id", "inner")
    return per_track_day.groupBy("artist_id", "sale_date").agg(
        F.sum("total").alias("units"),
        F.count(F.lit(1)).alias("tracks"),
        F.sum("rows").alias("sales_rows"),
    )


def sales_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units, distinct tracks and rows by artist, week (its Monday) and release year, with all subtotals and the grand total.

    A dimension that a row sums over is NULL; an unknown release year is 0.
    Sales are summed per (track, week) before the join, so each of the eight
    groupings handles those sums instead of every sales row.
    """
    songs = _songs(spark, base_dir).select("track_id", "artist_id", F.coalesce("year", F.lit(0)).alias("year"))
    sales = _sales(spark, base_dir).withColumn("sale_week", F.date_trunc("week", "sale_date").cast("date"))
    measures = [F.sum("total").alias("units"), F.count_distinct("track_id").alias("tracks"), F.sum("rows").alias("sales_rows")]
    return star_aggregate(
        track_totals(sales, by=["sale_week"]), [(songs, "track_id")], ["artist_id", "sale_week", "year"], measures, subtotals=True
    )


# ---------------------------------------------------------------- layouts

def songs_duration_layout(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rewrite songs range-ordered by duration; returns the written table."""
    out = out_dir or work_path(spark, "songs_by_duration")
    songs = _songs(spark, base_dir)
    writers.write_sorted(songs, out, "duration", "track_id")
    return spark.read.parquet(out).select(*SONG_COLUMNS)


def sales_bucketed_layout(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, buckets: int | None = None, table: str | None = None
) -> DataFrame:
    """Save sales bucketed by track id and sorted by sale date; returns the saved table.

    The table is external: its files live in ``out_dir`` (by default a new
    folder below the shared checkpoint folder), and it is registered in the
    session catalog as ``table`` (by default a new unique name).  It has as
    many buckets as the session has shuffle partitions, unless told otherwise.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    out = out_dir or work_path(spark, "sales_bucketed")
    table = table or "sales_by_track_" + uuid.uuid4().hex[:12]
    writers.write_bucketed(_sales(spark, base_dir), table, out, "track_id", ["sale_date"], buckets)
    return spark.table(table).select(*SALES_COLUMNS)
