"""Exact numbers for words and lines of flat text columns, and sums per row."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def codes(values: np.ndarray | pa.Array) -> np.ndarray:
    """Equal values as equal numbers, counted from 0 in the order in which they first appear."""
    array = values if isinstance(values, pa.Array) else pa.array(values)
    return np.asarray(array.dictionary_encode().indices, np.int64)


def codes_in_rows(code: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Numbers that also tell rows apart."""
    return codes(row * (code.max(initial=0) + 1) + code)


def first_of_each(code: np.ndarray) -> np.ndarray:
    """Which elements of ``codes`` appear for the first time."""
    highest = np.maximum.accumulate(np.append(-1, code))
    return code > highest[:-1]


def stretches(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """``data`` cut into neighbouring stretches of ``sizes`` bytes."""
    edges = np.append(0, np.cumsum(sizes, dtype=np.int64))
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(edges), pa.py_buffer(np.ascontiguousarray(data))])


def row_sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The sum of ``values`` from each of ``starts`` to the next."""
    out, full = np.zeros(len(starts) - 1, np.int64), np.flatnonzero(np.diff(starts))
    if len(full):
        out[full] = np.add.reduceat(values, starts[full], dtype=np.int64)
    return out
