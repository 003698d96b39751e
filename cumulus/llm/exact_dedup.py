"""Exact duplicates of whole texts, found by a 128-bit hash and confirmed by their bytes.

Texts count as equal when they are the same without ASCII white space.  Of
equal texts the longest original stays, then the one with the smallest id.
Rows are grouped by the MD5 hash of the bare text and by the bare text
itself, so two texts that share a hash stay apart.  Each task merges its own
copies before the shuffle: a group that holds a third of all rows arrives as
one row per task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cumulus.llm.words import BLANKS
from cumulus.sources.tables import read_table


def _bare(text: Column) -> Column:
    return F.translate(F.coalesce(text, F.lit("")), BLANKS, "")


def _first_choice(text: Column, doc_id: Column) -> Column:
    """The least of these is the row that stays."""
    return F.struct((-F.length(F.coalesce(text, F.lit("")))).alias("shorter"), doc_id.isNull().alias("no_id"), doc_id.alias("doc_id"))


def label_copies(docs: DataFrame, content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """One row per row of ``docs``: its ``keep_id``, ``group_size``, whether it is ``kept``, and its text's SHA-256.

    A null text is empty, and empty texts are equal.  A null ``doc_id`` comes
    after all others.  Of repeated rows with one id, one is kept.  Columns
    other than ``doc_id`` and ``text`` are ignored; an empty table gives no rows.
    """
    texts = docs.select(
        "doc_id", _bare(F.col("text")).alias("bare"), _first_choice(F.col("text"), F.col("doc_id")).alias("choice")
    ).withColumn("hash", content_hash(F.col("bare")))
    digest = F.sha2("bare", 256).alias("text_sha256")
    groups = (
        texts.groupBy("hash", "bare")
        .agg(F.count(F.lit(1)).alias("group_size"), F.min("choice").alias("best"))
        .where("group_size > 1")
        .select("hash", digest, "group_size", "best")
    )
    rows = texts.select("hash", digest, "choice").groupBy("hash", "text_sha256", "choice").agg(F.count(F.lit(1)).alias("repeats"))
    return (
        rows.join(groups, ["hash", "text_sha256"], "left")
        .withColumn("repeat", F.explode(F.sequence(F.lit(1), F.col("repeats").cast("int"))))
        .select(
            "choice.doc_id",
            F.when(F.col("best").isNull(), F.col("choice.doc_id")).otherwise(F.col("best.doc_id")).alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
            ((F.col("repeat") == 1) & (F.col("best").isNull() | F.col("best").eqNullSafe(F.col("choice")))).alias("kept"),
            "text_sha256",
        )
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns as they are, without exact copies of others.

    The same rows stay as in ``label_copies``; which of several repeated rows
    with one id stays is decided by a hash of the row.
    """
    row = F.struct(*[docs[c] for c in docs.columns])
    choice = F.struct(_first_choice(docs["text"], docs["doc_id"]), F.xxhash64(*[docs[c] for c in docs.columns]))
    bare = _bare(docs["text"])
    texts = docs.select(row.alias("row"), bare.alias("bare"), F.md5(bare).alias("hash"), choice.alias("choice"))
    return texts.groupBy("hash", "bare").agg(F.min_by("row", "choice").alias("row")).select("row.*")


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of equal texts that each document belongs to, and which one stays."""
    return label_copies(read_table(spark, base_dir, "documents"))
