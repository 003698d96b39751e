"""Token ids on disk: patched frame-of-reference blocks in Parquet pages.

A page holds the ids of consecutive documents.  Its ids are coded in blocks
of 1024.  Each block stores its minimum once and the differences to it at a
bit width that fits 95 % of them; the few larger ones are exceptions, listed
with their positions.  An index of block starts at the front of the page lets
a reader decode any one block alone.  A page, little-endian:

    number of ids            uint32
    number of blocks         uint32
    start of each block      uint32 each, from the first byte after the index
    per block:
      minimum                uint32
      bit width              uint16
      number of exceptions   uint16
      packed differences     32 * width uint32; in lane l, value j of the
                             block's rows of 32 takes the bits from j * width
      exception positions    uint16 each
      exception differences  uint32 each

Pages are rows of a Parquet table, so Spark writes them to any file system,
commits them whole and skips the pages' data when only the index columns
(``part``, ``page``, ``first``, ``doc_ids``, ``doc_tokens``) are read.
``part`` and ``page`` give the order of the stream, ``first`` counts the ids
before the page in its part.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from cumulus.llm.ragged import offsets_of
from cumulus.llm.tokens import ids_column, share_tokenizer, small_batches, with_end, worker_encoder
from cumulus.session import work_path
from cumulus.sources.tables import read_table

BLOCK = 1024
_LANES = 32
#: Share of a block's differences that fit its bit width.
_PERCENTILE = 0.95
#: A page is closed at the end of the document that brings it to this many ids.
PAGE_IDS = 1 << 20

PAGES = "part int, page int, first bigint, doc_ids array<bigint>, doc_tokens array<bigint>, ids binary"


def _widths(values: np.ndarray) -> np.ndarray:
    """Bits that each value takes."""
    return np.frexp(values.astype(np.float64))[1]


def encode_page(ids: np.ndarray) -> bytes:
    """Code the ids of a page; see the module text."""
    count = -(-len(ids) // BLOCK)
    padded = np.full(count * BLOCK, ids[-1] if len(ids) else 0, dtype=np.uint32)
    padded[: len(ids)] = ids
    blocks = padded.reshape(count, BLOCK)
    least = blocks.min(axis=1) if count else np.zeros(0, dtype=np.uint32)
    rest = blocks - least[:, None]
    at = int(_PERCENTILE * (BLOCK - 1))
    widths = _widths(np.partition(rest, at, axis=1)[:, at]) if count else np.zeros(0, dtype=int)
    coded: list[bytes] = [b""] * count
    for width in np.unique(widths).tolist():
        own = np.flatnonzero(widths == width)
        values = rest[own]
        large = values >> np.uint32(width) > 0 if width < 32 else np.zeros(values.shape, dtype=bool)
        rows = np.where(large, 0, values).reshape(len(own), BLOCK // _LANES, _LANES)
        packed = np.zeros((len(own), width, _LANES), dtype=np.uint32)
        for j in range(BLOCK // _LANES):
            word, shift = divmod(j * width, 32)
            if width:
                packed[:, word] |= rows[:, j] << np.uint32(shift)
            if shift + width > 32:
                packed[:, word + 1] |= rows[:, j] >> np.uint32(32 - shift)
        for i, block in enumerate(own.tolist()):
            where = np.flatnonzero(large[i])
            coded[block] = b"".join((
                struct.pack("<IHH", least[block], width, len(where)), packed[i].astype("<u4", copy=False).tobytes(),
                where.astype("<u2").tobytes(), values[i, where].astype("<u4").tobytes(),
            ))
    starts = offsets_of(np.array([len(x) for x in coded], dtype=np.int64))[:-1]
    return b"".join((struct.pack("<II", len(ids), count), starts.astype("<u4").tobytes(), *coded))


def _decode(page: bytes, wanted: range | None) -> np.ndarray:
    size, count = struct.unpack_from("<II", page)
    starts = np.frombuffer(page, "<u4", count, 8).astype(np.int64) + 8 + 4 * count
    chosen = wanted if wanted is not None else range(count)
    out = np.empty((len(chosen), BLOCK), dtype=np.uint32)
    heads = [struct.unpack_from("<IHH", page, starts[b]) for b in chosen]
    widths = np.array([h[1] for h in heads], dtype=np.int64)
    for width in np.unique(widths).tolist():
        own = np.flatnonzero(widths == width)
        packed = np.stack([np.frombuffer(page, "<u4", width * _LANES, starts[chosen[i]] + 8) for i in own]).reshape(len(own), width, _LANES)
        rows = np.zeros((len(own), BLOCK // _LANES, _LANES), dtype=np.uint32)
        mask = np.uint32((1 << width) - 1)
        for j in range(BLOCK // _LANES if width else 0):
            word, shift = divmod(j * width, 32)
            value = packed[:, word] >> np.uint32(shift)
            if shift + width > 32:
                value = value | packed[:, word + 1] << np.uint32(32 - shift)
            rows[:, j] = value & mask
        out[own] = rows.reshape(len(own), BLOCK)
    for i, (least, width, exceptions) in enumerate(heads):
        if exceptions:
            at = starts[chosen[i]] + 8 + 4 * width * _LANES
            out[i, np.frombuffer(page, "<u2", exceptions, at)] = np.frombuffer(page, "<u4", exceptions, at + 2 * exceptions)
        out[i] += np.uint32(least)
    return out.ravel()[: size - chosen[0] * BLOCK] if len(chosen) else np.zeros(0, dtype=np.uint32)


def decode_page(page: bytes) -> np.ndarray:
    """All ids of a page."""
    return _decode(page, None)


def decode_block(page: bytes, block: int) -> np.ndarray:
    """The ids of one block of a page, found through the index of block starts."""
    return _decode(page, range(block, block + 1))


def write_token_files(docs: DataFrame, path: str, end_id: int = 2, tokenizer_dir: str | None = None) -> None:
    """Tokenize ``doc_id`` and ``text`` and write the ids to ``path`` in ascending ``doc_id`` order.

    ``end_id`` follows each document.  A null text is empty; documents with a
    null ``doc_id`` come first; rows that share a ``doc_id`` are ordered by a
    hash of their texts.  Other columns are ignored.  An empty table writes
    files without pages.
    """
    shared = share_tokenizer(docs.sparkSession, tokenizer_dir)

    def pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, page = worker_encoder(shared.value), TaskContext.get().partitionId(), 0
        written = 0
        held: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []

        def closed() -> pa.RecordBatch:
            doc_ids = pa.concat_arrays([x[0] for x in held])
            sizes = np.concatenate([x[1] for x in held])
            whole = pa.array([0, len(sizes)], pa.int32())
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([page], pa.int32()), pa.array([written], pa.int64()),
                 pa.ListArray.from_arrays(whole, doc_ids), pa.ListArray.from_arrays(whole, pa.array(sizes)), pa.array([encode_page(np.concatenate([x[2] for x in held]))], pa.binary())],
                names=["part", "page", "first", "doc_ids", "doc_tokens", "ids"],
            )

        for batch in small_batches(batches, "text"):
            ids, offsets = with_end(*encoder.encode(batch.column("text")), end_id)
            first = 0
            while first < len(batch):
                room = PAGE_IDS - sum(len(x[2]) for x in held)
                last = min(len(batch), int(np.searchsorted(offsets, offsets[first] + room)))
                last = max(last, first + 1)
                held.append((batch.column("doc_id").slice(first, last - first), np.diff(offsets[first : last + 1]), ids[offsets[first] : offsets[last]]))
                if (size := sum(len(x[2]) for x in held)) >= PAGE_IDS:
                    yield closed()
                    held, page, written = [], page + 1, written + size
                first = last
        if held:
            yield closed()

    keys = [F.col("doc_id"), F.xxhash64("text")]
    ordered = docs.select(F.col("doc_id").cast("bigint"), F.col("text")).repartitionByRange(*keys).sortWithinPartitions(*keys)
    ordered.mapInArrow(pages, PAGES).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of ``write_token_files``.

    ``start`` counts the ids of all documents before it, ``n_tokens`` its own
    ids, and ``ids`` holds them as little-endian unsigned 32-bit integers.
    """
    stored = spark.read.schema(PAGES).parquet(path)
    sizes = stored.select("part", F.aggregate("doc_tokens", F.lit(0).cast("bigint"), lambda total, n: total + n).alias("size"))
    # one row per written file
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("size").alias("size"))
    parts = parts.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                page = batch.slice(i, 1)
                offsets = offsets_of(page.column("doc_tokens").flatten().to_numpy())
                yield pa.RecordBatch.from_arrays(
                    [page.column("doc_ids").flatten(), pa.array(offsets[:-1] + (page.column("first")[0].as_py() + page.column("before")[0].as_py())), pa.array(np.diff(offsets)),
                     ids_column(decode_page(page.column("ids")[0].as_py()), offsets)],
                    names=["doc_id", "start", "n_tokens", "ids"],
                )

    return stored.join(F.broadcast(parts), "part").mapInArrow(documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def tokenized_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as token files, read them back and return each one's place and checksum."""
    path = work_path(spark, "tokens")
    write_token_files(read_table(spark, base_dir, "documents"), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
