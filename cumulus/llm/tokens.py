"""Token ids of whole texts, at the cost of encoding each distinct word once.

Byte-pair encoding of running text spends nearly all its time on words it
has seen before.  ``TextEncoder`` splits a batch of texts at ASCII white
space, encodes only words that are new to the worker process and assembles
each text's ids from them.  This equals encoding the text itself for every
tokenizer whose pre-tokenizer drops white space and never joins two words,
as ``word_bpe_49k.json`` does.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from cumulus.llm.ragged import offsets_of, take

TOKENIZER_FILE = "word_bpe_49k.json"

#: Words made of these characters fall into the same pieces under every Unicode version.
_PLAIN_WORD = r"^[!-~À-ÖØ-öø-įıĴ-ňŊ-ž]+$"
#: The tokenizer's own split pattern, and what is left of it for words without apostrophes and digits.
_PIECES = r"('s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+)"
_SYMBOLS = r"([!-/:-@\[-`{-~]+)"
#: Pieces a worker remembers; it starts afresh when there are more.
_MAX_PIECES = 500_000
#: Pieces encoded in one call, joined by spaces.
_PIECES_PER_CALL = 200


class TextEncoder:
    """Encodes batches of texts with the tokenizer whose JSON text is given."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        #: Whether a token ends a piece.
        self._ends = np.zeros(self._tokenizer.get_vocab_size(), dtype=bool)
        for token, number in self._tokenizer.get_vocab().items():
            self._ends[number] = token.endswith("</w>")
        self._forget()

    def _forget(self) -> None:
        self._pieces = pa.array([], pa.string())
        self._ids = np.zeros(0, dtype=np.uint32)
        self._offsets = np.zeros(1, dtype=np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts as one array, and the offsets of each text's ids.  A null text is empty."""
        words = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
        coded = pc.dictionary_encode(words.flatten())
        word_rows = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        ids, id_offsets = self._encode_words(coded.dictionary.cast(pa.string()))
        flat, per_word = take(ids, id_offsets, word_rows)
        text_starts = words.offsets.to_numpy().astype(np.int64) - words.offsets[0].as_py()
        return flat, per_word[text_starts]

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct words."""
        plain = pc.and_(
            pc.match_substring_regex(words, _PLAIN_WORD), pc.invert(pc.match_substring(words, "<|"))
        ).to_numpy(zero_copy_only=False)
        lower = pc.utf8_lower(words.filter(pa.array(plain)))
        mixed = pc.match_substring_regex(lower, r"['0-9]")
        spaced = pc.replace_with_mask(
            pc.replace_substring_regex(lower, _SYMBOLS, r" \1 "), mixed,
            pc.replace_substring_regex(lower.filter(mixed), _PIECES, r" \1 "),
        )
        pieces = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(spaced))
        piece_rows = self._rows_of(pc.dictionary_encode(pieces.flatten()))
        ids, per_piece = take(self._ids, self._offsets, piece_rows)
        plain_offsets = per_piece[pieces.offsets.to_numpy().astype(np.int64)]

        # other words, few as a rule, are left whole to the tokenizer
        others = [x.ids for x in self._tokenizer.encode_batch(words.filter(pa.array(~plain)).to_pylist(), add_special_tokens=False)]
        other_offsets = offsets_of(np.array([len(x) for x in others], dtype=np.int64))
        both = np.concatenate([ids, *[np.array(x, dtype=np.uint32) for x in others]])
        offsets = np.concatenate([plain_offsets, plain_offsets[-1] + other_offsets[1:]])
        rows = np.empty(len(words), dtype=np.int64)
        rows[plain] = np.arange(plain.sum())
        rows[~plain] = plain.sum() + np.arange(len(others))
        return take(both, offsets, rows)

    def _rows_of(self, coded: pa.DictionaryArray) -> np.ndarray:
        """Where the remembered ids of each piece are, after encoding those not seen before."""
        if len(self._pieces) > _MAX_PIECES:
            self._forget()
        rows = pc.index_in(coded.dictionary, value_set=self._pieces)
        new = coded.dictionary.filter(pc.is_null(rows))
        if len(new):
            calls = pa.array([*range(0, len(new), _PIECES_PER_CALL), len(new)], pa.int32())
            calls = pc.binary_join(pa.ListArray.from_arrays(calls, new), " ").to_pylist()
            found = self._tokenizer.encode_batch_fast(calls, add_special_tokens=False)
            ids = np.concatenate([np.array(x.ids, dtype=np.uint32) for x in found])
            ends = np.flatnonzero(self._ends[ids]) + 1
            if len(ends) != len(new):
                raise ValueError("this tokenizer doesn't mark the end of each word, so its texts can't be put together from words")
            self._pieces = pa.concat_arrays([self._pieces, new])
            self._offsets = np.concatenate([self._offsets, self._offsets[-1] + ends])
            self._ids = np.concatenate([self._ids, ids])
            rows = pc.index_in(coded.dictionary, value_set=self._pieces)
        return pc.take(rows, coded.indices).to_numpy(zero_copy_only=False).astype(np.int64)


def with_end(ids: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same texts' ids, each text followed by ``end_id``."""
    longer = offsets + np.arange(len(offsets), dtype=np.int64)
    out = np.full(longer[-1], end_id, dtype=np.uint32)
    inside = np.ones(longer[-1], dtype=bool)
    inside[longer[1:] - 1] = False
    out[inside] = ids
    return out, longer


def ids_column(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary column of the lists' ids, as little-endian unsigned 32-bit integers."""
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets * 4), pa.py_buffer(ids.astype("<u4", copy=False))]
    ).cast(pa.binary())


def small_batches(batches: Iterable[pa.RecordBatch], text: str, max_bytes: int = 6_000_000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with at most ``max_bytes`` of text, or one row, to bound a task's memory."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        first = 0
        while first < len(ends):
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            # copied, as some Arrow functions read slices wrongly
            yield batch.take(pa.array(np.arange(first, last)))
            pa.default_memory_pool().release_unused()  # idle workers share the executor's memory
            first = last


_encoders: dict[int, TextEncoder] = {}


def worker_encoder(tokenizer_json: str) -> TextEncoder:
    """The encoder of this worker process, which keeps its words from task to task."""
    key = hash(tokenizer_json)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = TextEncoder(tokenizer_json)
    return _encoders[key]


def share_tokenizer(spark: SparkSession, tokenizer_dir: str | None = None):
    """Broadcast a tokenizer's JSON text (2 MB, whatever the data) to all executors."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, TOKENIZER_FILE), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())
