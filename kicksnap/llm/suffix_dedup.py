"""Remove repeated passages, byte by byte, with suffix arrays.

The stretches of text whose windows may repeat (``repeats``) are dealt to shards.  Each shard sorts
the suffixes of its stretches by Larsson-Sadakane refinement, takes the common prefixes of
neighbours by Kasai's rule, and so knows every window that it holds twice.  Stretches under one
hash meet in one shard, unless they are too many; then they are dealt to several, and the shards'
sorted windows are merged by binary search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kicksnap.llm import flat, repeats
from kicksnap.llm.work import stored

GRAM = 32
SHARD_STRETCHES = 8_000
BORDER = b"\xff"
"""A byte that UTF-8 never uses stands between stretches."""


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes of ``data`` in the order of their first ``depth`` bytes or more.

    Sorts by eight bytes first, then doubles that length by the ranks of the suffixes that follow,
    and looks only at groups that are not yet told apart.
    """
    n = len(data)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    key = np.zeros(n, np.uint64)
    for k in range(8):
        key = (key << np.uint64(8)) | padded[k : k + n]
    order = np.argsort(key, kind="stable")
    new = np.append(True, key[order][1:] != key[order][:-1])
    rank = np.empty(n + 1, np.int64)
    rank[n] = -1
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    length = 8
    while length < depth:
        alone = new & np.append(new[1:], True)
        place = np.flatnonzero(~alone)
        if not len(place):
            break
        own = order[place]
        group = rank[own]
        key = group * (n + 1) + rank[np.minimum(own + length, n)] + 1
        by = np.argsort(key, kind="stable")
        own, key = own[by], key[by]
        order[place] = own
        differs = np.append(True, key[1:] != key[:-1])
        new[place] = differs
        rank[own] = np.maximum.accumulate(np.where(differs, place, 0))
        length *= 2
    return order


def common_prefixes(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Length of the common prefix of each suffix in ``order`` with the one before it.

    By Kasai's rule a suffix shares at least one byte less with its predecessor than the suffix one
    place to the left does with its own, and exactly that where the bytes on the left agree.  Only
    the others are compared, eight bytes at a time.
    """
    n = len(data)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    left = before - 1
    derived = np.zeros(n, bool)
    derived[1:] = (left[1:] >= 0) & (data[left[1:]] == data[:-1]) & (before[:-1] == left[1:])
    at = np.flatnonzero(~derived & (before >= 0))
    padded = np.concatenate([data, np.zeros(1, np.uint8)])
    shared = np.zeros(n, np.int64)
    a, b, live = at.copy(), before[at], np.arange(len(at))
    while len(live):
        equal = np.ones(len(live), bool)
        for _ in range(8):
            equal &= (a < n) & (b < n)
            equal &= padded[np.minimum(a, n)] == padded[np.minimum(b, n)]
            a, b = a + equal, b + equal
        shared[at[live[~equal]]] = a[~equal] - at[live[~equal]]
        a, b, live = a[equal], b[equal], live[equal]
    source = np.maximum.accumulate(np.where(derived, 0, np.arange(n)))
    return (shared[source] - (np.arange(n) - source))[order]


def stretches(docs: DataFrame, judged: DataFrame, window: int) -> DataFrame:
    """The text of every run that must be compared, and the shard that it goes to."""
    need = judged.where("open or example")
    shards = need.count() // SHARD_STRETCHES + 1
    parts = F.ceil(F.col("rivals") / SHARD_STRETCHES)
    spread = F.xxhash64("least", F.pmod(F.xxhash64("doc_id", "first"), parts))
    need = need.select(*repeats.DOC, "first", "windows", "open", (parts > 1).alias("split"),
                       F.pmod(spread, F.lit(shards)).alias("shard"))
    fields = ["first", "windows", "open", "split", "shard"]

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, starts in flat.text_slices(batches, "text"):
            at, (first, windows, is_open, split, shard) = repeats.list_rows(batch.column("of"))
            row = np.repeat(np.arange(len(batch)), np.diff(at))
            begin = starts[row] + first
            text = [data[a:b].tobytes() for a, b in zip(begin.tolist(), (begin + windows - 1 + window).tolist())]
            ids = batch.select(repeats.DOC).take(pa.array(row))
            yield pa.RecordBatch.from_arrays(
                [*ids.columns, pa.array(first), pa.array(is_open), pa.array(split), pa.array(shard), pa.array(text, pa.binary())],
                [*repeats.DOC, "first", "open", "split", "shard", "stretch"])

    return repeats.with_lists(docs, need, fields, "inner").mapInArrow(
        take, "doc_id long, version long, first int, open boolean, split boolean, shard long, stretch binary")


FOUND = "doc_id long, version long, start int, stop int, print long, shard long, twice boolean"


def shard_repeats(window: int):
    """Spans that repeat within a shard; for split hashes also one entry per distinct window."""

    def find(table: pa.Table) -> pa.Table:
        texts = table.column("stretch").to_pylist()
        data = np.frombuffer(BORDER.join([*texts, b""]), np.uint8)
        starts = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])
        order = suffix_array(data, window)
        shared = common_prefixes(data, order)
        row = np.searchsorted(starts, order, "right") - 1
        valid = order + window < starts[row + 1]
        order, row = order[valid], row[valid]
        group = np.cumsum(shared < window)[valid]
        size = np.bincount(group)
        twice = size[group] > 1
        is_open, split = np.asarray(table.column("open")), np.asarray(table.column("split"))
        first = np.asarray(table.column("first"))
        at = first[row] + order - starts[row]
        told = twice & is_open[row]
        by = np.lexsort((at[told], row[told]))
        r, s = row[told][by], at[told][by]
        cut = np.append(True, (r[1:] != r[:-1]) | (s[1:] > s[:-1] + window)) if len(r) else np.zeros(0, bool)
        head = np.flatnonzero(cut)
        tail = np.append(head[1:], len(r)) - 1 if len(head) else head
        each = np.append(True, group[1:] != group[:-1]) & split[row] if len(row) else np.zeros(0, bool)
        prints = flat.stretch_hash(flat.prefix_sums(flat.BYTE_CODES[data]), order[each], order[each] + window).view(np.int64)
        rows = np.concatenate([r[head], row[each]])
        ids = table.select([*repeats.DOC, "shard"]).take(pa.array(rows))
        n, m = len(head), int(each.sum())
        return pa.table({
            "doc_id": ids["doc_id"], "version": ids["version"],
            "start": pa.array(np.concatenate([s[head], at[each]]), pa.int32()),
            "stop": pa.array(np.concatenate([s[tail] + window, at[each] + window]), pa.int32()),
            "print": pa.array(np.concatenate([np.zeros(n, np.int64), prints]), mask=np.arange(n + m) < n),
            "shard": ids["shard"], "twice": np.concatenate([np.ones(n, bool), (twice | ~is_open[row])[each]])})

    return find


def merge_shards(table: pa.Table) -> pa.Table:
    """Windows whose only place in their own shard is matched in another shard's sorted windows."""
    table = table.sort_by("print")
    prints, shard = np.asarray(table["print"]), np.asarray(table["shard"])
    elsewhere = np.zeros(len(table), bool)
    for one in np.unique(shard):
        own = np.flatnonzero(shard == one)
        elsewhere[own] = np.searchsorted(prints, prints[own], "right") - np.searchsorted(prints, prints[own], "left") > 1
    return table.filter(pa.array(elsewhere & ~np.asarray(table["twice"])))


def repeated_spans(docs: DataFrame, window: int) -> DataFrame:
    """Stretches (doc_id, version, start, stop; in bytes) covered by windows that occur twice or more."""
    judged = repeats.repeats(docs, repeats.byte_units, window, GRAM, "suffix")
    found = stored(stretches(docs, judged, window).groupBy("shard").applyInArrow(shard_repeats(window), FOUND), "suffix-found")
    split = found.where("print is not null")
    tasks = split.count() // 500_000 + 1
    merged = split.groupBy(F.pmod("print", F.lit(tasks))).applyInArrow(merge_shards, FOUND)
    span = [*repeats.DOC, "start", "stop"]
    return repeats.whole_spans(judged, window).union(found.where("print is null").select(span)).union(merged.select(span))


def remove_repeats(docs: DataFrame, window: int = 200, with_text: bool = True) -> DataFrame:
    """Remove every byte of ``text`` covered by a ``window``-byte string that also starts elsewhere.

    The other start may lie in the same document or overlap; all copies go, and strings are judged
    on the texts as given.  Needs columns doc_id and text; others are ignored.  A null text is an
    empty one, shorter texts stay whole, rows that repeat are separate documents, and an empty table
    gives an empty result.

    Returns doc_id, version (a hash of the text), n_units (bytes), n_removed, n_spans, kept_sha256
    and kept_text (null unless ``with_text``).
    """
    docs = repeats.versioned(docs)
    return repeats.cut_spans(docs, repeated_spans(docs, window), by_word=False, with_text=with_text)


def without_repeats(docs: DataFrame, window: int = 200) -> DataFrame:
    """``docs`` with ``text`` rid of every ``window``-byte string that occurs elsewhere.

    All rows and other columns stay as they are; a null text becomes an empty one.
    """
    others = F.struct(*(c for c in docs.columns if c != "text")).alias("others")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("version"), "text", others)
    cut = repeats.cut_spans(rows, repeated_spans(repeats.versioned(docs), window), by_word=False, with_text=True)
    return cut.select(*(F.col("kept_text").alias(c) if c == "text" else F.col(f"others.{c}") for c in docs.columns))
