"""Friend graph jobs: adjacency lists, request lookups, timelines and PageRank.

Front-end requests come from ``api_requests`` (routes compared exactly) and
are answered in bulk by joins against ``members``, ``friend_links`` and
``photos`` instead of one lookup per request.  Friend ids are decimal text
sorted as strings (``10`` before ``2``) with repeats and self-loops kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from cumulus.operators.graph import pagerank
from cumulus.operators.ranking import top_k_per_group
from cumulus.session import work_path
from cumulus.sources import writers
from cumulus.sources.tables import read_table

UNAUTHORIZED = "Unauthorized"
#: Followers of one user that meet that user's own follows in one task, about.
FOLLOWERS = 10_000


def requests_for(spark: SparkSession, base_dir: str, route: str) -> DataFrame:
    return read_table(spark, base_dir, "api_requests").where(F.col("route") == F.lit(route))


def adjacency(links: DataFrame) -> DataFrame:
    """``(src, friends)``: every dst of the src as text, sorted as strings, repeats kept."""
    return links.groupBy("src").agg(
        F.sort_array(F.collect_list(F.col("dst").cast("string"))).alias("friends")
    )


def friend_adjacency_lists(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every user's friends, written as a table and as one line of text per user."""
    out = out_dir or work_path(spark, "friend_adjacency_lists")
    lists = writers.written(adjacency(read_table(spark, base_dir, "friend_links")), f"{out}/table")
    write_adjacency(lists, f"{out}/text")
    return lists


def write_adjacency(lists: DataFrame, path: str) -> None:
    """Tab-separated lines: src, then the friends joined by single spaces."""
    line = F.concat_ws("\t", F.col("src").cast("string"), F.array_join("friends", " "))
    lists.select(line.alias("value")).write.mode("overwrite").text(path)


def check_logins(requests: DataFrame, members: DataFrame) -> DataFrame:
    """Add ``name`` and ``known``: the member's name when id and credential both match exactly, else Unauthorized.

    ``known`` tells a member who is called Unauthorized from a failed login.
    """
    m = members.select(
        F.col("user_id").alias("_uid"), F.col("credential").alias("_cred"), F.col("user_name").alias("_name"), F.lit(True).alias("_known")
    )
    joined = requests.join(
        m, (requests["user_id"] == m["_uid"]) & (requests["credential"] == m["_cred"]), "left"
    )
    return joined.withColumn("name", F.coalesce("_name", F.lit(UNAUTHORIZED))).withColumn(
        "known", F.coalesce("_known", F.lit(False))
    ).drop("_uid", "_cred", "_name", "_known")


def login_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each /login request with the member's name or Unauthorized."""
    members = read_table(spark, base_dir, "members")
    answered = check_logins(requests_for(spark, base_dir, "/login"), members)
    return answered.select("request_id", "user_id", "name")


def _answered(answers: DataFrame, out: str) -> DataFrame:
    """Write answers as a table and as one JSON document per request; return the table."""
    stored = writers.written(answers, f"{out}/table")
    to_json_documents(stored).write.mode("overwrite").text(f"{out}/json")
    return stored


def friend_list_lookup(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each /friends request with the user's sorted friend ids ([] when none), also written as JSON documents."""
    reqs = requests_for(spark, base_dir, "/friends").select("request_id", "user_id")
    asked = reqs.select(F.col("user_id").alias("src"))
    lists = adjacency(read_table(spark, base_dir, "friend_links").join(asked, "src", "left_semi"))
    joined = reqs.join(lists, reqs["user_id"] == lists["src"], "left")
    answers = joined.select(
        "request_id", "user_id", F.coalesce("friends", F.array().cast("array<string>")).alias("friends")
    )
    return _answered(answers, out_dir or work_path(spark, "friend_list_lookup"))


def photo_lookup(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each /photo request with the user's photo time and url (NULLs when none), also written as JSON documents."""
    photos = read_table(spark, base_dir, "photos").select(
        F.col("user_id").alias("_uid"), "photo_time", "url"
    )
    reqs = requests_for(spark, base_dir, "/photo").select("request_id", "user_id")
    joined = reqs.join(photos, reqs["user_id"] == photos["_uid"], "left")
    answers = joined.select("request_id", "user_id", "photo_time", "url")
    return _answered(answers, out_dir or work_path(spark, "photo_lookup"))


def to_json_documents(df: DataFrame, col: str = "json") -> DataFrame:
    """One JSON document per row with every field, NULLs written out."""
    return df.select(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias(col))


def timeline_entries(users: DataFrame, links: DataFrame, photos: DataFrame, members: DataFrame) -> DataFrame:
    """Per user in ``users``: the sorted photo entries of its distinct friends that have a photo.

    Built once per user, not once per request, so a user who sends many
    requests costs one pass over its friends.
    """
    friends = links.join(users.select(F.col("user_id").alias("src")), "src", "left_semi").select(
        "src", F.col("dst").alias("friend")
    ).distinct()
    with_photo = friends.join(
        photos.select(F.col("user_id").alias("friend"), "photo_time", "url"), "friend", "inner"
    ).join(
        members.select(F.col("user_id").alias("friend"), F.col("user_name").alias("fname")), "friend", "left"
    )
    entry = F.struct(
        F.col("photo_time"), F.col("fname").alias("name"), F.col("url"), F.col("friend").alias("user_id")
    )
    grouped = with_photo.groupBy("src").agg(F.sort_array(F.collect_list(entry)).alias("_entries"))
    return grouped.select(
        F.col("src").alias("user_id"),
        F.transform(
            "_entries",
            lambda e: F.struct(
                e["user_id"].alias("user_id"), e["name"].alias("name"),
                e["photo_time"].alias("photo_time"), e["url"].alias("url"),
            ),
        ).alias("photos"),
    )


def friend_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each /timeline request: the user's name (or Unauthorized) and its friends' photos by time."""
    members = read_table(spark, base_dir, "members")
    reqs = check_logins(
        requests_for(spark, base_dir, "/timeline").select("request_id", "user_id", "credential"), members
    )
    ok = reqs.where("known").select("user_id").distinct()
    entries = timeline_entries(
        ok, read_table(spark, base_dir, "friend_links"), read_table(spark, base_dir, "photos"), members
    )
    joined = reqs.join(
        entries.withColumnRenamed("user_id", "_uid"),
        (reqs["user_id"] == F.col("_uid")) & reqs["known"],
        "left",
    )
    empty = F.array().cast(entries.schema["photos"].dataType)
    return joined.select("request_id", "name", F.coalesce("photos", empty).alias("photos"))


def suggest_friends(links: DataFrame, k: int = 10, followers: int = FOLLOWERS) -> DataFrame:
    """``(user_id, rank, friend_id, mutual)``: for each ``src``, whom the users that it follows follow most.

    ``mutual`` counts the followed users who follow the candidate.  A user is
    never suggested to itself or to someone who follows it already.  Ties go
    to the smaller id; loops and repeated links don't count.

    The paths over a user are as many as its followers times its follows.  The
    followers of a popular user are dealt to several tasks, each of which gets
    that user's follows, so no task sees more than ``followers`` of them.
    """
    follows = links.where("src != dst").select("src", "dst").distinct()
    spread = follows.groupBy("dst").agg((F.floor(F.count(F.lit(1)) / followers) + 1).alias("tasks"))
    first = follows.join(spread, "dst").select(
        F.col("src").alias("user_id"), F.col("dst").alias("via"), F.pmod(F.xxhash64("src"), F.col("tasks")).alias("task")
    )
    second = follows.join(spread.withColumnRenamed("dst", "src"), "src").select(
        F.col("src").alias("via"), F.col("dst").alias("friend_id"), F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("tasks") - 1)).alias("task")
    )
    paths = first.join(second, ["via", "task"]).where("user_id != friend_id").select("user_id", "friend_id", F.lit(1).alias("path"))
    # follows are counted along, which tells known friends without another join
    known = follows.select(F.col("src").alias("user_id"), F.col("dst").alias("friend_id"), F.lit(0).alias("path"))
    counted = paths.union(known).groupBy("user_id", "friend_id").agg(F.sum("path").alias("mutual"), F.min("path").alias("least")).where("least = 1")
    best = top_k_per_group(counted, ["user_id"], [F.desc("mutual"), "friend_id"], k, "rank")
    return best.select("user_id", "rank", "friend_id", "mutual")


def friend_suggestions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten people most followed by those whom a user follows, for every user."""
    return suggest_friends(read_table(spark, base_dir, "friend_links"))


def friend_pagerank(spark: SparkSession, base_dir: str, damping: float = 0.85, iterations: int = 10) -> DataFrame:
    """PageRank over the distinct follow edges."""
    links = read_table(spark, base_dir, "friend_links")
    return pagerank(links, damping=damping, iterations=iterations)
