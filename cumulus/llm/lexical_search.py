"""Exact ranked search for words, with inverted lists blocked by similarity.

The corpus becomes a table of term vectors: which of the searched terms each
document has, how often, and how long it is.  Tiles of documents and searches
then meet.  Within a tile each term's posting list is divided into blocks of
similar documents, and each block is summarised by the largest weight that any
of its documents has for each term.

Searches go through their terms from the rarest to the most frequent.  A
document's other terms then all come later, so a summary bounds the whole
score of every document that wasn't met before.  A block is skipped only if
that bound is below the worst result so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from cumulus.llm.ragged import offsets_of
from cumulus.llm.tiles import meet
from cumulus.llm.tokens import small_batches
from cumulus.llm.words import coded_words
from cumulus.operators.ranking import top_k_per_group
from cumulus.session import work_path
from cumulus.sources.tables import read_table
from cumulus.sources.writers import written

#: Documents of a block, about.
BLOCK = 64
#: Documents and searches that meet in one task.
_DOCUMENTS, _SEARCHES = 4096, 512
#: Weights held at once: documents times searched terms.
_CELLS = 1 << 23
#: Bits that tell searched terms from most others.
_FILTER = 1 << 20

#: Every byte of a UTF-8 text as part of a term, in small letters, or as a space.
_TERM_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def only_terms(texts: pa.Array) -> pa.Array:
    """The texts with A to Z in small letters and a space for every ASCII character that is no letter or digit."""
    texts = pa.concat_arrays([pc.fill_null(texts.cast(pa.large_string()), "")])
    _, offsets, data = texts.buffers()
    return pa.LargeStringArray.from_buffers(len(texts), offsets, pa.py_buffer((data.to_pybytes() if data else b"").translate(_TERM_BYTES)))


def _vectors(rows: DataFrame, key: str, wanted: bytes | None = None) -> DataFrame:
    """``key``, the text's length ``n`` in terms, and its distinct ``terms``, as 64-bit hashes, with their numbers ``tf``.

    ``wanted`` is a bit set of terms; others may be left out.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = None if wanted is None else np.unpackbits(np.frombuffer(wanted, dtype=np.uint8)).astype(bool)
        for batch in small_batches(batches, "text"):
            distinct, words, offsets = coded_words(only_terms(batch.column("text")))
            hashes = pd.util.hash_array(distinct.to_numpy(zero_copy_only=False).astype(object)) if len(distinct) else np.zeros(0, dtype=np.uint64)
            own = np.repeat(np.arange(len(batch)), np.diff(offsets))
            if bits is not None:
                there = bits[hashes % np.uint64(_FILTER)][words]
                own, words = own[there], words[there]
            pairs, tf = np.unique(own * max(1, len(distinct)) + words, return_counts=True)
            own, words = np.divmod(pairs, max(1, len(distinct)))
            ends = offsets_of(np.bincount(own, minlength=len(batch))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), pa.array(np.diff(offsets)), pa.ListArray.from_arrays(ends, pa.array(hashes[words].view(np.int64))), pa.ListArray.from_arrays(ends, pa.array(tf))],
                names=[key, "n", "terms", "tf"],
            )

    return rows.select(key, "text").mapInArrow(count, f"{key} bigint, n bigint, terms array<bigint>, tf array<bigint>")


def _bit_set(terms: DataFrame) -> bytes:
    """The terms as a set of ``_FILTER`` bits, which is all that the driver sees of them."""
    at = F.col("term").bitwiseAND(F.lit(_FILTER - 1))  # the same for signed and unsigned numbers
    bits = np.zeros(_FILTER, dtype=np.uint8)
    bits[terms.select(at.alias("at")).distinct().toArrow().column(0).to_numpy()] = 1
    return np.packbits(bits).tobytes()


def _grouped(vectors: np.ndarray) -> np.ndarray:
    """The group of each row: its most similar one of a few rows that are spread over all."""
    few = vectors[:: max(1, BLOCK)]
    lengths = np.sqrt(np.einsum("ij,ij->i", few, few))
    return (vectors @ few.T / np.maximum(lengths, 1)).argmax(axis=1)


class Best:
    """The ``k`` best documents of each search; ties go to smaller ids."""

    def __init__(self, searches: int, k: int):
        self.k, self.worst = k, np.zeros(searches)
        self.found = [(np.zeros(0), np.zeros(0, dtype=np.int64))] * searches

    def add(self, search: int, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.found[search][0], scores]), np.concatenate([self.found[search][1], ids])
        order = np.lexsort((ids, -scores))[: self.k]
        self.found[search] = scores[order], ids[order]
        if len(order) == self.k:
            self.worst[search] = scores[order[-1]]


def search_blocks(weights: np.ndarray, ids: np.ndarray, searches: np.ndarray, best: Best) -> int:
    """Add the best of these documents to ``best``; returns how many blocks were skipped.

    ``weights`` has a row for each document and ``searches`` one for each
    search; both have a column for each term, rarest first.
    """
    skipped = 0
    small = weights.astype(np.float32)
    for term in range(weights.shape[1]):
        posting = np.flatnonzero(weights[:, term])
        asking = np.flatnonzero(searches[:, term])
        if not len(posting) or not len(asking):
            continue
        group = _grouped(small[posting, term:])
        posting, group = posting[np.argsort(group, kind="stable")], np.sort(group)
        starts = np.flatnonzero(np.diff(group, prepend=-1))
        summaries = np.maximum.reduceat(weights[posting, term:], starts, axis=0)
        later = searches[asking, term:].T
        open_blocks = summaries @ later >= best.worst[asking]
        skipped += open_blocks.size - int(open_blocks.sum())
        used = open_blocks.any(axis=1)
        in_block = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(posting))))
        rows = used[in_block]
        posting, in_block = posting[rows], in_block[rows]
        scores = weights[posting, term:] @ later
        # a document with an earlier term of the search was met there
        met = (weights[posting, :term] @ searches[asking, :term].T) > 0
        at, who = np.nonzero(open_blocks[in_block] & ~met & (scores >= best.worst[asking]))
        order = np.argsort(who, kind="stable")
        at, who = at[order], who[order]
        cuts = np.searchsorted(who, np.arange(len(asking) + 1))
        for i in np.unique(who):
            own = at[cuts[i] : cuts[i + 1]]
            best.add(asking[i], scores[own, i], ids[posting[own]])
    return skipped


def _dense(lists: pa.Array, values: pa.Array, terms: np.ndarray) -> np.ndarray:
    """One row for each list, with the value of each of the ``terms``."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    own = np.repeat(np.arange(len(lists)), np.diff(offsets))
    flat, numbers = lists.flatten().to_numpy(), values.flatten().to_numpy()
    order = np.argsort(terms)
    column = order[np.minimum(np.searchsorted(terms, flat, sorter=order), len(terms) - 1)]
    there = terms[column] == flat
    out = np.zeros((len(lists), len(terms)))
    out[own[there], column[there]] = numbers[there]
    return out


def search_words(docs: DataFrame, searches: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents for each search: ``search_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    ``docs`` has ``doc_id`` and ``text``, ``searches`` has ``search_id`` and
    ``text``.  Terms are runs of letters and digits, where every character
    beyond ASCII counts as a letter and A to Z as small ones.  With N documents
    that have terms, L terms in all, n in a document and df documents with a
    term, a document scores the sum over the search's distinct terms of

        floor(1000 * ln((2N + 2) / (2df + 1))) * (10**9 * tf div (1000 * tf + 8 * m))

    where m = 10 + 90 * n * N div L is its length in percent of the average,
    smoothed.  Only scores above 0 count; equal ones go by ``doc_id``.

    Null texts have no terms.  Each row of ``docs`` is a document; one without
    ``doc_id`` counts in N, L and df but is never a result.  Rows of
    ``searches`` with the same ``search_id``, null included, are one search
    for the terms of all.  Other columns are ignored; empty tables give no rows.
    """
    spark = docs.sparkSession
    asked = searches.select(searches["search_id"].cast("bigint").alias("search_id"), searches["text"].alias("text"))
    asked = written(_vectors(asked, "search_id").select("search_id", F.explode("terms").alias("term")).distinct(), work_path(spark, "search-terms"))
    texts = docs.select(docs["doc_id"].cast("bigint").alias("doc_id"), docs["text"].alias("text"))
    vectors = written(_vectors(texts, "doc_id", _bit_set(asked)), work_path(spark, "term-vectors"))

    total, length = vectors.where("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    frequency = vectors.select(F.explode("terms").alias("term")).join(asked.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * total + 2) / (2 * F.col("df") + 1)))
    weighed = asked.join(frequency.withColumn("weight", weight).where("weight > 0"), "term")
    weighed = weighed.groupBy(F.coalesce("search_id", F.lit(0)).alias("search_id"), F.col("search_id").isNull().alias("unnamed")).agg(
        F.collect_list("term").alias("terms"), F.collect_list("weight").alias("weights"), F.collect_list("df").alias("dfs")
    ).withColumn("search", F.xxhash64("search_id", "unnamed"))
    weighed = written(weighed, work_path(spark, "searches"))

    def search(own: pa.Table, rows: pa.Table) -> pa.Table:
        own, rows = own.combine_chunks(), rows.combine_chunks()
        best = Best(len(own), k)
        if len(own) and len(rows):
            columns = {c: own.column(c).combine_chunks() for c in ("terms", "weights", "dfs")}
            terms, first = np.unique(columns["terms"].flatten().to_numpy(), return_index=True)
            terms = terms[np.argsort(columns["dfs"].flatten().to_numpy()[first], kind="stable")]
            wanted = _dense(columns["terms"], columns["weights"], terms)
            step = max(1, _CELLS // len(terms))
            for at in range(0, len(rows), step):
                part = rows.slice(at, step).combine_chunks()
                lists, counts = part.column("terms").combine_chunks(), part.column("tf").combine_chunks()
                tf = _dense(lists, counts, terms).astype(np.int64)
                n = part.column("n").to_numpy()
                m = 10 + 90 * n * total // length
                weights = (1_000_000_000 * tf // (1000 * tf + 8 * m[:, None])).astype(np.float64)
                search_blocks(weights, part.column("doc_id").to_numpy(), wanted, best)
        sizes = [len(ids) for _, ids in best.found]
        return pa.table({
            "search_id": pa.array(np.repeat(own.column("search_id").to_numpy(), sizes), pa.int64()),
            "unnamed": own.column("unnamed").take(pa.array(np.repeat(np.arange(len(own)), sizes), pa.int64())),
            "doc_id": pa.array(np.concatenate([ids for _, ids in best.found]) if sizes else [], pa.int64()),
            "score": pa.array(np.concatenate([scores for scores, _ in best.found]).astype(np.int64) if sizes else [], pa.int64()),
        })

    found = meet(
        weighed, vectors.where("doc_id IS NOT NULL AND size(terms) > 0"), ("search", "doc_id"), search,
        "search_id bigint, unnamed boolean, doc_id bigint, score bigint", _SEARCHES, _DOCUMENTS,
    )
    ranked = top_k_per_group(found.where("score > 0"), ["search_id", "unnamed"], [F.desc("score"), "doc_id"], k, "rank")
    return ranked.select(F.when(~F.col("unnamed"), F.col("search_id")).alias("search_id"), "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 10 documents that match each item of ``benchmark`` best."""
    items = read_table(spark, base_dir, "benchmark").select(F.col("item_id").alias("search_id"), "text")
    return search_words(read_table(spark, base_dir, "documents"), items).withColumnRenamed("search_id", "item_id")
