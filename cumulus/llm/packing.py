"""Pack tokenized examples into training sequences under several limits at once.

A sequence may hold only so many tokens, so many segments (pieces of
examples) and so many loss-bearing tokens.  This is vector bin packing.  The
dot-product heuristic fills one sequence at a time: of the waiting examples
that fit, it takes the one whose demands, each as a share of its limit, point
most in the direction of the room that is left.  When none fits whole, an
example is cut to fill the sequence exactly and its rest keeps waiting.

Each task packs the rows it reads and holds a bounded number of them, so
nothing is shuffled and no group of rows has to meet.  A lost task is read
and packed again with the same result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from cumulus.llm.ragged import cut
from cumulus.llm.tokens import ids_column, share_tokenizer, small_batches, with_end, worker_encoder
from cumulus.sources.tables import read_table

PIECES = (
    "doc_id bigint, start bigint, length bigint, loss_tokens bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, ids binary"
)


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 4096
    segments: int = 1024
    loss_tokens: int = 4096


class Packer:
    """Packs examples, given by their token counts, in the order they come.

    ``add`` takes examples as rows of (example, first token, number of
    tokens, tokens before the first loss-bearing one).  ``fill`` returns
    finished pieces as rows of (example, first token, number of tokens,
    loss-bearing tokens, sequence, offset in the sequence).
    """

    #: Examples that the next one is chosen from.
    WINDOW = 512

    def __init__(self, limits: Limits):
        self._caps = np.array([limits.tokens, limits.segments, limits.loss_tokens], dtype=np.int64)
        if self._caps.min() < 1:
            raise ValueError("every limit must be at least 1")
        self._waiting = np.zeros((0, 4), dtype=np.int64)
        self._sequences = 0

    def add(self, examples: np.ndarray) -> None:
        self._waiting = np.concatenate([self._waiting, examples[examples[:, 2] > 0]])

    def waiting(self) -> np.ndarray:
        return self._waiting

    def renumber(self, examples: np.ndarray) -> None:
        """Give the waiting examples new numbers."""
        self._waiting[:, 0] = examples

    @staticmethod
    def _demand(rows: np.ndarray) -> np.ndarray:
        loss = rows[:, 2] - np.clip(rows[:, 3] - rows[:, 1], 0, rows[:, 2])
        return np.stack([rows[:, 2], np.ones_like(loss), loss], axis=1)

    def fill(self, last: bool) -> np.ndarray:
        """Pack while a full window and enough to fill a sequence wait, or all of it if these were the last examples."""
        out: list[tuple] = []
        left = self._demand(self._waiting).sum(axis=0)
        window, rest = self._waiting[: self.WINDOW].copy(), self.WINDOW
        demand = self._demand(window)
        while len(window) and (last or (len(window) == self.WINDOW and (left >= self._caps).any())):
            room, taken, pieces = self._caps.copy(), np.zeros(len(window), dtype=bool), []
            while room.all():
                if taken.all():  # all of the window fitted, so the sequence goes on with the next one
                    window = self._waiting[rest : rest + self.WINDOW].copy()
                    rest += len(window)
                    demand, taken = self._demand(window), np.zeros(len(window), dtype=bool)
                    if not len(window):
                        break
                fits = (demand <= room).all(axis=1) & ~taken
                if fits.any():
                    best = int(np.argmax(np.where(fits, demand @ (room / self._caps**2), -1.0)))
                    pieces.append((*window[best, :3], demand[best, 2]))
                    room -= demand[best]
                    taken[best] = True
                else:  # cut the longest to what is left
                    best = int(np.argmax(np.where(taken, -1, demand[:, 0])))
                    example, start, length, prompt = window[best]
                    length = min(length, room[0], max(prompt - start, 0) + room[2])
                    piece = np.array([[example, start, length, prompt]])
                    pieces.append((example, start, length, self._demand(piece)[0, 2]))
                    room -= self._demand(piece)[0]
                    window[best, 1] += length
                    window[best, 2] -= length
                    demand[best] = self._demand(window[best : best + 1])[0]
            out += self._place(pieces)
            left -= self._caps - room
            new = self._waiting[rest : rest + self.WINDOW - int((~taken).sum())]
            rest += len(new)
            window = np.concatenate([window[~taken], new])
            demand = np.concatenate([demand[~taken], self._demand(new)])
        self._waiting = np.concatenate([window, self._waiting[rest:]])
        return np.array(out, dtype=np.int64).reshape(-1, 6)

    def _place(self, pieces: list[tuple]) -> Iterator[tuple]:
        """Sequence numbers and offsets for pieces that go together.

        If they don't fill a sequence, they are cut into sequences whose
        lengths are powers of two: these need no padding.
        """
        total = int(sum(length for _, _, length, _ in pieces))
        sizes = [total] if total == self._caps[0] else [1 << b for b in reversed(range(total.bit_length())) if total >> b & 1]
        offset = 0
        for example, start, length, loss in pieces:
            while length:
                part = min(length, sizes[0] - offset)
                own = max(0, part - (length - loss))  # loss-bearing tokens come last
                yield example, start, part, own, self._sequences, offset
                start, length, loss, offset = start + part, length - part, loss - own, offset + part
                if offset == sizes[0]:
                    self._sequences, offset = self._sequences + 1, 0
                    sizes.pop(0)


def pack_texts(
    docs: DataFrame, limits: Limits = Limits(), end_id: int = 2, prompt: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize ``doc_id`` and ``text`` and pack them; see the module text.

    ``prompt`` names a column with text that comes before ``text`` and bears
    no loss, as in instruction data.  One row per piece: ``start`` and
    ``length`` are its place among the document's ``doc_tokens`` ids (which
    include the closing ``end_id``), ``loss_tokens`` how many of its ids bear
    loss, ``sequence_id`` and ``offset`` where it goes, ``ids`` its ids as
    little-endian unsigned 32-bit integers.

    A null text or prompt is empty, an empty document is its ``end_id``, a
    null or repeated ``doc_id`` is kept as it is.  An empty table gives no
    rows; other columns are ignored.
    """
    shared = share_tokenizer(docs.sparkSession, tokenizer_dir)
    before = F.col(prompt) if prompt else F.lit("")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = worker_encoder(shared.value), Packer(limits)
        task = TaskContext.get().partitionId() << 40
        ids, offsets, doc_ids = np.zeros(0, dtype=np.uint32), np.zeros(1, dtype=np.int64), pa.array([], pa.int64())

        def packed(last: bool) -> pa.RecordBatch:
            rows = packer.fill(last)
            data = cut(ids, offsets[rows[:, 0]] + rows[:, 1], rows[:, 2])
            sizes = np.diff(offsets)[rows[:, 0]]
            return pa.RecordBatch.from_arrays(
                [doc_ids.take(pa.array(rows[:, 0])), *map(pa.array, (rows[:, 1], rows[:, 2], rows[:, 3], sizes, rows[:, 4] + task, rows[:, 5])), ids_column(*data)],
                names=["doc_id", "start", "length", "loss_tokens", "doc_tokens", "sequence_id", "offset", "ids"],
            )

        for batch in small_batches(batches, "text"):
            new, new_offsets = with_end(*encoder.encode(batch.column("text")), end_id)
            prompts, prompt_offsets = encoder.encode(batch.column("prompt"))
            prompt_sizes = np.diff(prompt_offsets)
            if len(prompts):
                n = len(batch)
                both = np.concatenate([prompts, new])
                starts = np.stack([prompt_offsets[:-1], new_offsets[:-1] + len(prompts)], axis=1).ravel()
                sizes = np.stack([prompt_sizes, np.diff(new_offsets)], axis=1).ravel()
                new, halves = cut(both, starts, sizes)
                new_offsets = halves[: 2 * n + 1 : 2]
            # documents that still wait go in front of the new ones
            old, numbers = np.unique(packer.waiting()[:, 0], return_inverse=True)
            old_ids, old_offsets = cut(ids, offsets[old], np.diff(offsets)[old])
            packer.renumber(numbers)
            ids = np.concatenate([old_ids, new])
            offsets = np.concatenate([old_offsets, old_offsets[-1] + new_offsets[1:]])
            doc_ids = pa.concat_arrays([doc_ids.take(pa.array(old)), batch.column("doc_id")])
            n = len(batch)
            packer.add(np.stack([np.arange(n) + len(old), np.zeros(n, dtype=np.int64), np.diff(new_offsets), prompt_sizes], axis=1))
            yield packed(last=False)
        yield packed(last=True)

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text"), before.alias("prompt")).mapInArrow(pack, PIECES)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of each document goes, with a checksum of its ids."""
    pieces = pack_texts(read_table(spark, base_dir, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "loss_tokens"
    )
