"""Keyed record lookups and access-log profiles for the front end.

Requests from ``api_requests`` are answered together by joins against
``detail_records``: single keys by an equi-join, ranges and neighbourhoods
by bucketed band joins.  The profiles (hot keys, strides between
consecutive keys, request rates) summarise the access log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from cumulus.operators.bandjoin import range_join
from cumulus.operators.ranking import rank_within
from cumulus.operators.sequences import previous_values
from cumulus.session import work_path
from cumulus.sources import writers
from cumulus.sources.tables import read_table

RADIUS = 32
LEAST_KEY, LARGEST_KEY = -(2**63), 2**63 - 1
SEQUENCE_BUCKET = "hour"


def _requests(spark: SparkSession, base_dir: str, route: str) -> DataFrame:
    return read_table(spark, base_dir, "api_requests").where(F.col("route") == F.lit(route))


def _records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "detail_records")


def key_range(records: DataFrame, key: str, lo: int, hi: int) -> DataFrame:
    """Rows of ``records`` with ``lo <= key <= hi``.

    A plain range predicate, so it reaches the Parquet scan; on a table
    written range-ordered by ``key`` (``detail_records_key_layout``), files
    and row groups outside the range are skipped by their statistics.
    """
    return records.where(F.col(key).between(lo, hi))


def key_detail_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each /detail request with the record of its key (NULL when absent)."""
    reqs = _requests(spark, base_dir, "/detail").select("request_id", "item_key")
    records = _records(spark, base_dir)
    joined = reqs.join(records, reqs["item_key"] == records["record_key"], "left")
    return joined.select("request_id", "item_key", "detail")


def key_range_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each /range request with every record in ``item_key..range_end``."""
    reqs = _requests(spark, base_dir, "/range").select("request_id", "item_key", "range_end")
    pairs = range_join(reqs, "item_key", "range_end", _records(spark, base_dir), "record_key")
    return pairs.select("request_id", "record_key", "detail")


def key_neighbour_fetch(spark: SparkSession, base_dir: str, radius: int = RADIUS) -> DataFrame:
    """Each /detail request with every record within ``radius`` keys of its key."""
    reqs = (
        _requests(spark, base_dir, "/detail")
        .where(F.col("item_key").isNotNull())
        .select(
            "request_id",
            # bounds stop at the ends of the key type
            (F.greatest("item_key", F.lit(LEAST_KEY + radius)) - radius).alias("_lo"),
            (F.least("item_key", F.lit(LARGEST_KEY - radius)) + radius).alias("_hi"),
        )
    )
    pairs = range_join(reqs, "_lo", "_hi", _records(spark, base_dir), "record_key")
    return pairs.select("request_id", "record_key", "detail")


def detail_records_key_layout(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rewrite the records range-ordered by key; returns the written table."""
    out = out_dir or work_path(spark, "detail_records_by_key")
    writers.write_sorted(_records(spark, base_dir), out, "record_key", "detail")
    return spark.read.parquet(out).select("record_key", "detail")


def access_hot_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests and distinct clients per requested key, ranked by requests."""
    reqs = _requests(spark, base_dir, "/detail").where(F.col("item_key").isNotNull())
    per_key = reqs.groupBy("item_key").agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("client_ip").alias("clients")
    )
    ranked = rank_within(per_key, [], [F.desc("requests"), "item_key"], rank_col="rank")
    return ranked.select("item_key", "requests", "clients", "rank")


def access_strides(spark: SparkSession, base_dir: str, bucket: str = SEQUENCE_BUCKET) -> DataFrame:
    """How often each key-to-key step occurs between a client's consecutive detail requests.

    Each client's requests are cut into ``bucket`` units of time (a
    ``date_trunc`` unit, hourly by default) so a very active
    client is processed by many tasks; the previous key across a bucket
    boundary is carried in from the bucket before.
    """
    reqs = (
        _requests(spark, base_dir, "/detail")
        .where(F.col("item_key").isNotNull())
        .select("client_ip", "ts", "request_id", "item_key")
        .withColumn("_bucket", F.date_trunc(bucket, "ts"))
    )
    with_prev = previous_values(reqs, ["client_ip"], ["ts", "request_id"], "_bucket", "item_key", 1, out_col="_prev")
    steps = with_prev.where(F.size("_prev") == 1).select(
        "client_ip", (F.col("item_key") - F.get("_prev", 0)).alias("stride")
    )
    return steps.groupBy("stride").agg(
        F.count(F.lit(1)).alias("occurrences"), F.count_distinct("client_ip").alias("clients")
    )


def request_rate_by_route(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests per exact route and UTC minute, retries and unknown routes included."""
    reqs = read_table(spark, base_dir, "api_requests")
    return reqs.groupBy("route", F.date_trunc("minute", "ts").alias("minute_start")).agg(
        F.count(F.lit(1)).alias("requests")
    )
