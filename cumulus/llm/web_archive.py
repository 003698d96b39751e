"""Web pages in WARC files, found through an index of byte offsets.

Every task writes its pages as one plain file of records, which any WARC
reader can read.  Of pages with the same content only one is stored whole; the
others are ``revisit`` records that refer to it.

Before anything else is read, an index is written with the place, length, URL
and digest of every record.  To read records, select rows of the index by any
condition.  Sorted by place, near ones are fetched together in one byte range,
and the rest of the archives isn't touched.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, functions as F

from cumulus.session import work_path
from cumulus.sources.tables import read_table
from cumulus.sources.writers import written

#: Pages with less content than this are always stored whole.
LEAST_SHARED = 1000
#: Records up to this far apart are read in one go, which reads at most so many bytes unless a record is longer.
GAP, RANGE = 64 << 10, 8 << 20

_END = "\r\n\r\n"
_RECORD = "urn:page:"
INDEX = (
    "page_id bigint, url string, path string, offset bigint, length bigint, record_type string, refers_to bigint, payload_digest string"
)
READ = "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, payload binary"


def _described(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``html`` with the size and digest of the content."""
    html = F.coalesce(pages["html"], F.lit(""))
    return pages.select(
        pages["page_id"].cast("bigint").alias("page_id"), pages["url"].alias("url"), html.alias("html"),
        F.octet_length(html).cast("bigint").alias("size"), F.sha1(html.cast("binary")).alias("digest"),
    )


def _shared(pages: DataFrame) -> DataFrame:
    """Content that several pages have, with the largest of their ids."""
    groups = pages.where((F.col("size") >= LEAST_SHARED) & F.col("page_id").isNotNull()).groupBy("digest", "size")
    return groups.agg(F.max("page_id").alias("first_id"), F.min("page_id").alias("_least")).where("_least < first_id").drop("_least")


def _records(pages: DataFrame, shared: DataFrame, date: str) -> DataFrame:
    """The text of each page's record, without the two line breaks that end it."""
    placed = pages.join(shared, ["digest", "size"], "left")
    whole = F.col("first_id").isNull() | F.col("page_id").isNull() | (F.col("page_id") == F.col("first_id"))
    name = lambda page: F.concat(F.lit(f"<{_RECORD}"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))
    # a line break in a URL would end its header
    url = F.replace(F.replace(F.coalesce("url", F.lit("")), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size"), F.lit(_END))
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(whole, "response").otherwise("revisit")),
        F.concat(F.lit("WARC-Record-ID: "), name(F.col("page_id"))),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), url),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(~whole, F.concat(F.lit("WARC-Refers-To: "), name(F.col("first_id")))),
        F.when(~whole, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(http) + F.when(whole, F.col("size")).otherwise(0)),
    ]
    return placed.select(F.concat(F.concat_ws("\r\n", *lines), F.lit(_END), http, F.when(whole, F.col("html")).otherwise("")).alias("value"))


def write_archives(pages: DataFrame, path: str, date: dt.datetime | None = None) -> DataFrame:
    """Write a record for each row of ``pages`` below ``path`` and return the stored index.

    ``pages`` has ``page_id``, ``url`` and ``html``.  Of pages with equal
    content of at least ``LEAST_SHARED`` bytes, the one with the largest
    ``page_id`` is stored whole.  A null ``html`` is an empty page and a null
    ``url`` an empty one; a page without ``page_id`` is always stored whole.
    Repeated rows give repeated records.  Other columns are ignored, and no
    pages give an empty index.  ``date`` is written into every record; it is
    now unless given.
    """
    described = _described(pages)
    stamp = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    shared = written(_shared(described), f"{path}/shared")
    # a text file whose lines end like WARC records
    _records(described, shared, stamp).write.option("lineSep", _END).text(f"{path}/warc")
    return written(index_archives(pages.sparkSession, f"{path}/warc"), f"{path}/index")


def index_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row for each record of the archives in a folder, as ``INDEX`` says."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column("path").to_pylist():
                rows = []
                for fields, offset, length in headers(_open(name)):
                    rows.append({**_described_by(fields), "path": name, "offset": offset, "length": length})
                    if len(rows) == 10_000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("path", pa.string()), ("offset", pa.int64()), ("length", pa.int64()),
                        ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_digest", pa.string())])
    # only names and sizes are read here, not the files
    return spark.read.format("binaryFile").load(path).where("length > 0").select("path").mapInArrow(scan, INDEX)


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def _described_by(fields: dict[str, str]) -> dict:
    number = lambda name: int(digits) if (digits := fields.get(name, "").removeprefix(f"<{_RECORD}").removesuffix(">")) else None
    return {
        "page_id": number("WARC-Record-ID"), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
        "refers_to": number("WARC-Refers-To"), "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
    }


def headers(file: pa.NativeFile) -> Iterator[tuple[dict[str, str], int, int]]:
    """Header fields, offset and length of each record of an archive, from its start."""
    at, size, start, held = 0, file.size(), 0, b""
    while at < size:
        end, step = held.find(_END.encode(), at - start), RANGE
        while end < 0:
            start, held = at, file.read_at(min(step, size - at), at)
            end, step = held.find(_END.encode()), 2 * step
            if end < 0 and at + len(held) >= size:
                raise ValueError(f"no record at byte {at}")
        fields = _fields(held[at - start : end])
        length = start + end - at + int(fields["Content-Length"]) + 2 * len(_END)
        yield fields, at, length
        at += length


def _open(path: str) -> pa.NativeFile:
    """A file of any store that Arrow knows, named as Spark names it."""
    system, name = fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
    return system.open_input_file(name)


def ranges(places: list[tuple[str, int, int]]) -> Iterator[tuple[str, int, int, list[int]]]:
    """Path, start and end of each byte range to read, and which of the sorted ``places`` (path, offset, length) lie in it."""
    first = 0
    for i in range(1, len(places) + 1):
        path, start, _ = places[first]
        end = places[i - 1][1] + places[i - 1][2]
        if i == len(places) or places[i][0] != path or places[i][1] > end + GAP or places[i][1] + places[i][2] > start + RANGE:
            yield path, start, end, list(range(first, i))
            first = i


def parse_record(record: bytes) -> dict:
    """The fields of ``READ`` from one record; a revisit has no ``payload`` but tells the size of what it refers to."""
    head, _, block = record.removesuffix(_END.encode()).partition(_END.encode())
    http, _, payload = block.partition(_END.encode())
    fields = _fields(head)
    found = _described_by(fields)
    size = int(http.decode().rsplit("Content-Length: ", 1)[1])
    whole = found["record_type"] == "response"
    if len(block) != int(fields["Content-Length"]) or (whole and (len(payload) != size or hashlib.sha1(payload).hexdigest() != found["payload_digest"])):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return {**found, "payload_bytes": size, "payload": payload if whole else None}


def read_records(index: DataFrame, payload: bool = True) -> DataFrame:
    """The records that the rows of ``index`` point to, as ``READ`` says; without ``payload`` that column is left out.

    Each record is checked against its own length and digest; a damaged one
    raises an error.
    """
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, file = None, None
        for batch in batches:
            places = list(zip(*(batch.column(c).to_pylist() for c in ("path", "offset", "length"))))
            for name, start, end, rows in ranges(places):
                if name != path:
                    path, file = name, _open(name)
                data = file.read_at(end - start, start)
                records = [parse_record(data[places[i][1] - start : places[i][1] + places[i][2] - start]) for i in rows]
                found = pa.RecordBatch.from_pylist(records, schema)
                yield found if payload else found.drop_columns(["payload"])

    places = index.select("path", "offset", "length").repartitionByRange("path", "offset").sortWithinPartitions("path", "offset")
    return places.mapInArrow(fetch, READ if payload else READ.rsplit(",", 1)[0])


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all ``pages`` to archives and describe each as read back from them."""
    index = write_archives(read_table(spark, base_dir, "pages"), work_path(spark, "web-archive"))
    return read_records(index, payload=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
