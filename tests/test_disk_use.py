import random
import time

from pyspark.sql import functions as F
from cumulus.operators.membership import may_be_in
from cumulus.streaming import pageviews_stream
from tests.llm.tables import words


def shuffle_files(spark):
    """Shuffle files on this machine's disk."""
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {f for f in files.mkString("\n").split("\n") if "/shuffle_" in f}


def test_a_bitmap_keeps_all_wanted_rows_and_few_others(spark):
    rows = spark.range(20_000)
    wanted = rows.where("id % 100 = 3")
    kept = {r.id for r in rows.where(may_be_in(F.col("id"), wanted)).collect()}
    assert {r.id for r in wanted.collect()} <= kept
    assert len(kept) < 250
    assert rows.where(may_be_in(F.col("id"), wanted.limit(0))).count() == 0


def test_parsing_a_stream_keeps_no_rows_in_memory(spark, sf0001, tmp_path, monkeypatch):
    def kept(*_):
        raise AssertionError("a micro-batch was kept")

    monkeypatch.setattr(type(spark.range(0)), "persist", kept)
    typed = pageviews_stream.stream_page_log_parse(spark, sf0001, str(tmp_path))
    lines = spark.read.parquet(f"{sf0001}/page_log.parquet").count()
    rejected = pageviews_stream.stream_quarantine(spark, str(tmp_path))
    assert rejected.where("reason IS NULL").count() == 0 < rejected.count()
    assert typed.count() + rejected.count() == lines
