"""Batches of texts as coded words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: ASCII white space, which separates words.
BLANKS = " \t\n\v\f\r"


def coded_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words of a batch, every text's words as rows of them, and each text's first word.

    Words are what ASCII white space separates; a null text has none.
    """
    split = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
    coded = pc.dictionary_encode(split.flatten())
    rows = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    offsets = split.offsets.to_numpy().astype(np.int64)
    offsets = offsets - offsets[0]
    full = pc.greater(pc.binary_length(coded.dictionary), 0).to_numpy(zero_copy_only=False)[rows] if len(rows) else np.zeros(0, dtype=bool)
    if not full.all():  # blanks at the ends of a text give empty words
        offsets = np.concatenate([[0], np.cumsum(full)])[offsets]
        rows = rows[full]
    return coded.dictionary.cast(pa.string()), rows, offsets


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each text's values."""
    total = np.concatenate([np.zeros(1, dtype=values.dtype), np.cumsum(values)])
    return total[offsets[1:]] - total[offsets[:-1]]
