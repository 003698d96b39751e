"""Loading headerless text files by position, with bad lines set aside.

Only line feeds end lines, and quotes and backslashes are ordinary
characters, so a CSV parser won't do.  A line is valid if it has exactly the
columns of its schema and each field suits its column's type; everything else
is kept unchanged for whoever has to repair it.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import ByteType, DataType, DateType, DoubleType, FloatType, IntegerType, LongType, ShortType, StringType, StructType

SONGS = (
    "track_id string, title string, song_id string, release string, artist_id string, artist_mbid string, artist_name string, "
    "duration double, artist_familiarity double, artist_hotness double, year int"
)
SALES = "track_id string, sale_date date, sales_count bigint"
LINKS = "src bigint, dst bigint"
ARTICLES = "doc_id bigint, title string, revised_at string, body string"

#: What a field of each type looks like.  A cast alone would also take outer spaces and suffixes such as ``1.5f``.
_NUMBER, _WHOLE = r"^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)\z", r"^[+-]?[0-9]+\z"
_FORMS: dict[type[DataType], str] = {
    DoubleType: _NUMBER, FloatType: _NUMBER, DateType: r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
    LongType: _WHOLE, IntegerType: _WHOLE, ShortType: _WHOLE, ByteType: _WHOLE,
}


def _typed(text: Column, kind: DataType) -> Column:
    """The field as a value of its column's type, NULL if it isn't one."""
    return text if isinstance(kind, StringType) else F.when(text.rlike(_FORMS[type(kind)]), text.try_cast(kind))


def load_delimited(
    spark: SparkSession, path: str, schema: str | StructType, out_dir: str, sep: str = ",", required: tuple[str, ...] = (), empty_is_null: bool = True
) -> DataFrame:
    """Load text files into the table ``out_dir`` and return its valid rows.

    The lines are parsed once; valid ones are stored as typed rows, others as
    they are (see ``quarantined``).  An empty field is valid unless its column
    is ``required``.  It becomes NULL, or stays an empty string in string
    columns if ``empty_is_null`` is false.  An earlier load in ``out_dir`` is
    replaced.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    lines = spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias("line"))
    fields = lines.select("line", F.split("line", re.escape(sep), -1).alias("_fields"))
    texts = fields.select("line", F.size("_fields").alias("_n"), *[F.get("_fields", i).alias(f.name) for i, f in enumerate(schema)])
    valid = F.col("_n") == len(schema)
    for f in schema:
        if f.name in required:
            valid &= F.col(f.name) != ""
        if not isinstance(f.dataType, StringType):
            valid &= (F.col(f.name) == "") | _typed(F.col(f.name), f.dataType).isNotNull()
    checked = texts.withColumn("valid", F.coalesce(valid, F.lit(False)))
    keeps_empty = lambda f: isinstance(f.dataType, StringType) and not empty_is_null
    value = lambda f: F.col(f.name) if keeps_empty(f) else F.when(F.col(f.name) != "", _typed(F.col(f.name), f.dataType))
    rows = checked.select(*[F.when(F.col("valid"), value(f)).alias(f.name) for f in schema], F.when(~F.col("valid"), F.col("line")).alias("bad_line"), "valid")
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("valid").parquet(out_dir)
    return _stored(spark, out_dir, schema).where("valid").select(*schema.fieldNames())


def _stored(spark: SparkSession, out_dir: str, schema: StructType) -> DataFrame:
    return spark.read.schema(StructType([*schema.fields, *StructType.fromDDL("bad_line string, valid boolean").fields])).parquet(out_dir)


def quarantined(spark: SparkSession, out_dir: str) -> DataFrame:
    """The lines, in the column ``line``, that a load into ``out_dir`` set aside."""
    return _stored(spark, out_dir, StructType()).where("not valid").select(F.col("bad_line").alias("line"))


def load_songs(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """A comma-separated song file as the song table."""
    return load_delimited(spark, path, SONGS, out_dir, required=("track_id",))


def load_sales(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """A comma-separated file of track, date and units as the sales table."""
    return load_delimited(spark, path, SALES, out_dir, required=("track_id", "sale_date"))


def load_links(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """A comma-separated file of who follows whom as the link table."""
    return load_delimited(spark, path, LINKS, out_dir, required=("src", "dst"))


def load_articles(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """A tab-separated dump of id, title, time of revision and markup as ``(doc_id, title, body)``."""
    return load_delimited(spark, path, ARTICLES, out_dir, "\t", ("doc_id",), empty_is_null=False).select("doc_id", "title", "body")
