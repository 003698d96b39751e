"""Render conversations of several speakers from each speaker's point of view.

Every participant is the assistant once: their turns are rendered as the
assistant's and bear loss, while all others appear as users under their own
names.  So one dialogue of n speakers gives n training examples.

A very long conversation is rendered in parts of ``PART`` consecutive turns,
however they are numbered, so no row holds more than that and the narrator's
opening.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cumulus.operators.ranking import rank_within
from cumulus.sources.tables import read_table

#: Turns in one part of a conversation.
PART = 512
START, END = "<|im_start|>", "<|im_end|>"


def _unmarked(text: Column) -> Column:
    """Text in which the turn markers can't be mistaken for real ones."""
    return F.replace(F.replace(F.coalesce(text, F.lit("")), F.lit(START), F.lit("<im_start>")), F.lit(END), F.lit("<im_end>"))


def render_perspectives(turns: DataFrame, speaker: str = "role", narrator: str = "system") -> DataFrame:
    """One row per conversation part and speaker of the conversation.

    ``turns`` has ``conv_id``, ``turn``, ``text`` and the speaker's name.
    Columns: ``conv_id``, ``part``, ``perspective`` (who is the assistant),
    ``turns`` (how many), ``text`` (the rendered dialogue) and ``mask``
    (``start`` and exclusive ``end`` in code points of what bears loss: the
    assistant's words with the marker that ends them).

    A speaker who is silent in a part has a row for it without a mask, so each
    perspective covers the whole dialogue.  The narrator's turns set the
    scene: they stay system turns for everyone, those before the first turn of
    anyone else open every later part too, and a conversation in which nobody
    else speaks gives no row.  Repeated rows count
    once; turns with one number go by speaker and text, and a null number
    comes first.  A null text is an empty turn, a null speaker is named
    ``unknown``.  Turns without a ``conv_id`` belong to no dialogue: each is
    rendered alone.  Other columns are ignored.
    """
    name = F.coalesce(_unmarked(F.col(speaker)), F.lit(""))
    name = F.when(F.trim(name) == "", "unknown").otherwise(F.regexp_replace(name, r"\s+", "_"))
    own = turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"), name.alias("speaker"), _unmarked(F.col("text")).alias("text")).distinct()
    placed = rank_within(own, ["conv_id"], ["turn", "speaker", "text"], rank_col="place")
    alone = F.when(F.col("conv_id").isNull(), F.xxhash64("turn", "speaker", "text"))
    part = F.when(F.col("conv_id").isNull(), F.lit(0).cast("bigint")).otherwise(F.floor((F.col("place") - 1) / PART))
    said = F.struct("turn", "speaker", "text")
    own = placed.select("conv_id", alone.alias("alone"), part.alias("part"), "place", said.alias("t"))

    # what the parts of a long conversation must know of each other
    speaks = F.when(F.col("t.speaker") != narrator, F.col("t.speaker"))
    heard = own.where(F.col("conv_id").isNotNull()).groupBy("conv_id", "part", speaks.alias("speaker")).agg(
        F.min(F.when(speaks.isNotNull(), F.col("place"))).alias("first")
    )
    long = heard.groupBy("conv_id").agg(
        F.min("first").alias("first"), F.collect_set("part").alias("parts"), F.collect_set("speaker").alias("speakers")
    ).where(F.size("parts") > 1)
    opening = own.where(F.col("t.speaker") == narrator).join(long, "conv_id").where(F.col("place") < F.col("first")).select(
        "conv_id", "alone", F.explode(F.filter("parts", lambda p: p > F.col("part"))).alias("part"), "t"
    )
    cast = long.select("conv_id", F.explode("parts").alias("part"), "speakers")

    parts = own.drop("place").unionByName(opening).unionByName(cast, allowMissingColumns=True).groupBy("conv_id", "alone", "part").agg(
        F.sort_array(F.collect_list("t")).alias("said"), F.first("speakers", ignorenulls=True).alias("speakers")
    )
    present = F.array_distinct(F.filter(F.transform("said", lambda t: t["speaker"]), lambda s: s != narrator))
    views = parts.select("conv_id", "part", "said", F.explode(F.coalesce("speakers", present)).alias("perspective"))

    def turn(t: Column) -> Column:
        mine = t["speaker"] == F.col("perspective")
        head = F.when(mine, "assistant").when(t["speaker"] == narrator, "system").otherwise(F.concat(F.lit("user name="), t["speaker"]))
        return F.struct(mine.alias("mine"), F.concat(F.lit(START), head, F.lit("\n")).alias("head"), F.concat(t["text"], F.lit(END)).alias("body"))

    views = views.withColumn("shown", F.transform("said", turn))
    # each turn's place follows from the lengths of those before it
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("mask"))

    def add(done: Column, t: Column) -> Column:
        start = done["at"] + F.length(t["head"])
        end = start + F.length(t["body"])
        spans = F.when(t["mine"], F.array(F.struct(start.alias("start"), end.alias("end")))).otherwise(F.array().cast("array<struct<start:int,end:int>>"))
        return F.struct((end + 1).alias("at"), F.concat(done["mask"], spans).alias("mask"))

    return views.select(
        "conv_id", "part", "perspective", F.size("said").alias("turns"),
        F.array_join(F.transform("shown", lambda t: F.concat(t["head"], t["body"], F.lit("\n"))), "").alias("text"),
        F.aggregate("shown", nothing, add)["mask"].alias("mask"),
    )


def conversation_perspectives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every conversation from the point of view of each of its speakers."""
    return render_perspectives(read_table(spark, base_dir, "conversations"))
