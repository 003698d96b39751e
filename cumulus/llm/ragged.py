"""Arrays of variable-length lists held as one flat array plus offsets."""

from __future__ import annotations

import numpy as np


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    """Start of each list and, last, the end of all: one entry more than there are lists."""
    out = np.zeros(len(lengths) + 1, dtype=np.int64)
    np.cumsum(lengths, out=out[1:])
    return out


def cut(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The slices of ``values`` with these starts and lengths, one after the other, as (flat values, offsets)."""
    out = offsets_of(lengths)
    where = np.repeat(starts - out[:-1], lengths)
    where += np.arange(out[-1], dtype=np.int64)
    return values[where], out


def take(values: np.ndarray, offsets: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lists numbered ``rows``, in that order, as (flat values, offsets)."""
    return cut(values, offsets[rows], offsets[rows + 1] - offsets[rows])
