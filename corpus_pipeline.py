"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, and its result is
written before the next one starts, so a lost executor costs no more than a
part of one stage.  All stages but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cumulus.llm.exact_dedup import drop_copies
from cumulus.llm.mixing import mix_documents
from cumulus.llm.near_duplicates import drop_near_duplicates
from cumulus.llm.packing import pack_texts
from cumulus.llm.quality import keep_quality
from cumulus.session import shuffles_freed, work_path
from cumulus.sources.tables import read_table


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier takes for junk."""
    return keep_quality(docs)


def drop_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of all documents with the same text."""
    return drop_copies(docs)


def drop_near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of all documents that share 80 % of their five-word shingles, directly or through others."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out sources to their target weights and shuffle."""
    return mix_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences."""
    return pack_texts(docs)


STAGES = [
    ("quality classifier", keep_clean),
    ("exact dedup", drop_exact),
    ("near-duplicate join", drop_near),
    ("source mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; one row per piece of a packed sequence."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = work_path(spark, "pipeline")
        with shuffles_freed(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
