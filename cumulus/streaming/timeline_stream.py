"""Friends' photos kept ready for every user while follows and photos change.

A timeline that is put together per request joins three tables each time.
Here the entries are stored, and each micro-batch of changes only touches the
entries they concern: those of the pairs that changed, and those of everybody
who follows a user with a new photo.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cumulus.sources.tables import read_table
from cumulus.streaming.runner import job_folder, read_stream, run_available
from cumulus.streaming.sinks import StreamTable, read_table_or_empty

#: Parts that the tables are stored in, by the followed user; a micro-batch reads only those it touches.
PARTS = 64


def _part(user: str | Column) -> Column:
    return F.pmod(F.xxhash64(user), F.lit(PARTS)).cast("int")


def _entries(follows: DataFrame, photos: DataFrame, members: DataFrame) -> DataFrame:
    """The timeline entry of each followed pair; ``gone`` if the follow ended or there is no photo."""
    pictures = photos.select(F.col("user_id").alias("friend_id"), "photo_time", "url", F.lit(True).alias("_photo"))
    names = members.select(F.col("user_id").alias("friend_id"), F.col("user_name").alias("name"))
    pairs = follows.select(F.col("src").alias("user_id"), F.col("dst").alias("friend_id"), "following", "part")
    joined = pairs.join(pictures, "friend_id", "left").join(names, "friend_id", "left")
    return joined.withColumn("gone", ~(F.col("following") & F.col("_photo").isNotNull()))


def _changes(spark: SparkSession, base_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    """Both kinds of events in one stream, so that one checkpoint covers them: ``src`` and ``dst``, or a photo of ``dst``."""
    follows = read_stream(spark, base_dir, "follow_events", max_files_per_trigger).where(F.col("op").isin("follow", "unfollow"))
    photos = read_stream(spark, base_dir, "photo_events", max_files_per_trigger)
    follows = follows.select("seq", "src", "dst", (F.col("op") == "follow").alias("following"))
    photos = photos.select("seq", F.col("user_id").alias("dst"), "photo_time", "url")
    return follows.unionByName(photos, allowMissingColumns=True)


def friend_timeline_incremental(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Every user's timeline entries: the name and latest photo of each user they follow.

    ``friend_links`` and ``photos`` are where it starts; ``follow_events`` and
    ``photo_events`` arrive as streams, and the event with the largest ``seq``
    counts for a pair or user, whatever the order of arrival.  The latest
    state of each pair and photo is kept with its ``seq``, ended follows
    included, so that an earlier event that arrives late can't undo it.
    """
    out = job_folder(spark, "friend_timeline_incremental", out_dir)
    members = read_table(spark, base_dir, "members")
    follows = StreamTable(spark, f"{out}/follows", "src bigint, dst bigint, seq bigint, following boolean, part int", ("src", "dst"), "part", newest="seq")
    photos = StreamTable(spark, f"{out}/photos", "user_id bigint, seq bigint, photo_time string, url string, part int", ("user_id",), "part", newest="seq")
    timeline = StreamTable(
        spark, f"{out}/timeline", "user_id bigint, friend_id bigint, name string, photo_time string, url string, gone boolean, part int",
        ("user_id", "friend_id"), "part", gone="gone",
    )

    ready = f"{out}/started"
    if read_table_or_empty(spark, ready, "started boolean").isEmpty():  # else a stop came after the starting state was stored
        links = read_table(spark, base_dir, "friend_links").select("src", "dst").distinct()
        follows.start(links.select("*", F.lit(None).cast("bigint").alias("seq"), F.lit(True).alias("following"), _part("dst").alias("part")))
        first = read_table(spark, base_dir, "photos")
        photos.start(first.select("user_id", F.lit(None).cast("bigint").alias("seq"), "photo_time", "url", _part("user_id").alias("part")))
        timeline.start(_entries(follows.rows(), photos.rows(), members).where("not gone"))
        spark.range(1).select(F.lit(True).alias("started")).write.mode("overwrite").parquet(ready)

    def apply(batch: DataFrame, batch_id: int) -> None:
        new = batch.withColumn("part", _part("dst")).persist()
        pairs = new.where("following IS NOT NULL").groupBy("src", "dst", "part").agg(F.max_by("following", "seq").alias("following"), F.max("seq").alias("seq"))
        pictures = new.where("following IS NULL").groupBy("dst", "part").agg(F.max_by(F.struct("seq", "photo_time", "url"), "seq").alias("_p"))
        follows.add(pairs, batch_id)
        photos.add(pictures.select(F.col("dst").alias("user_id"), "part", "_p.*"), batch_id)
        touched = F.col("part").isin([r[0] for r in new.select("part").distinct().collect()])  # at most PARTS
        known = follows.rows(touched)
        concerned = known.join(pairs.select("src", "dst"), ["src", "dst"], "left_semi").union(known.join(pictures.select("dst"), "dst", "left_semi").select(known.columns))
        timeline.add(_entries(concerned.distinct(), photos.rows(touched), members), batch_id)
        new.unpersist()

    run_available(_changes(spark, base_dir, max_files_per_trigger).writeStream.foreachBatch(apply), f"{out}/_checkpoints/changes")
    return timeline.rows().select("user_id", "friend_id", "name", "photo_time", "url")
