"""Whole Arrow text columns as flat numpy arrays: words, rolling hashes and sliding minima.

Hashes are 64-bit polynomials over the bytes, so the hash of any stretch comes from two prefix
sums.  Every helper treats a null text as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19
LONG_WORD = 64
_ODD = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_ODD, -1, 1 << 64)
_MASK = (1 << 64) - 1
SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def _byte_codes(seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(1, _MASK, 256, dtype=np.uint64)


BYTE_CODES = _byte_codes(11)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _ODD, np.uint64), np.full(size, _INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The multiplier's powers 0 to ``size`` - 1, and those of its inverse."""
    up, down = _powers(max(SLICE_BYTES + 1, 1 << (size - 1).bit_length()))
    return up[:size], down[:size]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of the hashes over all 64."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(29)
    return h


def column(array: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and each row's start in them (one more at the end)."""
    if isinstance(array, pa.ChunkedArray):
        array = array.combine_chunks()
    array = pc.fill_null(array.cast(pa.large_binary()), b"")
    _, starts, data = array.buffers()
    at = np.frombuffer(starts, np.int64)[array.offset : array.offset + len(array) + 1] if len(array) else np.zeros(1, np.int64)
    flat = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return flat[at[0] : at[-1]], at - at[0]


def slices(starts: np.ndarray, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``most`` bytes each; a longer row is a range of its own."""
    row, rows = 0, len(starts) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(starts, starts[row] + most, "right")) - 1)
        yield row, end
        row = end


def text_slices(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Each batch in slices of bounded size, with the bytes and row starts of its text column."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0)
        for a, b in slices(np.concatenate([[0], np.cumsum(np.asarray(sizes), dtype=np.int64)])):
            part = batch.slice(a, b - a)
            yield part, *column(part.column(text))


def prefix_sums(codes: np.ndarray) -> np.ndarray:
    """Sums from which ``stretch_hash`` takes the hash of any stretch of ``codes``."""
    out = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * powers(len(codes) + 1)[0][:-1], out=out[1:])
    return out


def stretch_hash(sums: np.ndarray, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
    """Hashes of the stretches [start, end): equal content gives equal hashes wherever it stands."""
    return mix((sums[end] - sums[start]) * powers(len(sums))[1][start])


def rolling_hash(sums: np.ndarray, length: int) -> np.ndarray:
    """The hash of every stretch of ``length`` codes."""
    n = max(0, len(sums) - length)
    return stretch_hash(sums, slice(0, n), slice(length, length + n))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    if len(values) < width:
        return values[:0]
    least, span = values, 1
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    rest = width - span
    return np.minimum(least[:-rest], least[rest:]) if rest else least


def word_bounds(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every word (a run of bytes other than ASCII white space) in each row."""
    inside = ~SPACES[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edge = starts[:-1][starts[:-1] < len(data)]
    opens[edge] = inside[edge]
    last = starts[1:][starts[1:] > 0] - 1
    closes[last] = inside[last]
    return np.flatnonzero(opens), np.flatnonzero(closes) + 1


def word_hashes(data: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each word.

    Different long stretches can be written on purpose so that their sums agree, so a word of more than
    LONG_WORD bytes gets a cryptographic hash."""
    out = stretch_hash(prefix_sums(BYTE_CODES[data]), first, end)
    for i in np.flatnonzero(end - first > LONG_WORD):
        out[i] = int.from_bytes(blake2b(data[first[i] : end[i]].tobytes(), digest_size=8).digest(), "little")
    return out


def runs_of_equal_minimum(codes: np.ndarray, starts: np.ndarray, window: int, gram: int):
    """Cut each row's windows of ``window`` codes into runs that share their least gram hash.

    Equal windows have an equal least hash, wherever they start, so a window can only repeat in
    runs of the same hash.  Returns, per run: row, first window (position in the row), number of
    windows, the least hash, a hash of the whole stretch that its windows cover, and whether a
    window could start twice within the run itself.
    """
    sums = prefix_sums(codes)
    grams = rolling_hash(sums, gram)
    least = sliding_min(grams, window - gram + 1)
    n = len(least)
    if not n:
        empty = np.zeros(0, np.int64)
        return empty, empty, empty, empty, empty, np.zeros(0, bool)
    new = np.ones(n, bool)
    np.not_equal(least[1:], least[:-1], out=new[1:])
    new[starts[:-1][starts[:-1] < n]] = True
    past = starts[1:] - window + 1
    new[past[(past > 0) & (past < n)]] = True
    first = np.flatnonzero(new)
    end = np.append(first[1:], n)
    row = np.searchsorted(starts, first, "right") - 1
    twice = grams[:n] == least
    twice[end - 1] = False
    within = np.add.reduceat(twice, first, dtype=np.int64) > 0
    keep = first + window <= starts[row + 1]
    first, end, row, within = first[keep], end[keep], row[keep], within[keep]
    whole = stretch_hash(sums, first, end + window - 1)
    return row, first - starts[row], end - first, least[first].view(np.int64), whole.view(np.int64), within
