"""Pack tokenized documents into sequences by best fit, planned on the histogram of lengths.

Best fit treats pieces of equal length alike, so the plan needs only how many pieces there are of
each length: at most as many numbers as a sequence has tokens, whatever the corpus.  Each piece then
takes its planned place by its rank among the pieces of its length.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kicksnap.llm import flat
from kicksnap.llm.work import running_total, stored

LENGTH = 2048
MOST_WORDS = 1 << 20
"""Distinct words whose ids a Python worker remembers before it starts anew."""
TOGETHER = 500
"""Words that are encoded as one text."""
PIECE = ["doc_id", "version", "piece", "start", "length", "ids_crc32"]


class WordIds:
    """Token ids of words, each distinct word encoded once.

    Right for tokenizers that never join text across white space.
    """

    def __init__(self, file: str):
        self.encoder = Tokenizer.from_file(file)
        self.forget()

    def forget(self) -> None:
        self.known, self.place = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.starts = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def learn(self, hashes: np.ndarray, words: list[str]) -> None:
        # many words make one text, as each text costs as much as some words; offsets tell whose a token is
        encoded = self.encoder.encode_batch([" ".join(words[a : a + TOGETHER]) for a in range(0, len(words), TOGETHER)], add_special_tokens=False)
        begin = np.cumsum([0, *(len(w) + 1 for w in words)])
        tokens = [np.fromiter(chain.from_iterable(e.offsets), np.int64)[::2] + begin[i * TOGETHER] for i, e in enumerate(encoded)]
        sizes = np.bincount(np.searchsorted(begin, np.concatenate(tokens), "right") - 1, minlength=len(words))
        place = np.arange(len(words)) + len(self.starts) - 1
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])
        self.ids = np.concatenate([self.ids, *(np.asarray(e.ids, np.uint32) for e in encoded)])
        at = np.searchsorted(self.known, hashes)
        self.known, self.place = np.insert(self.known, at, hashes), np.insert(self.place, at, place)

    def of_rows(self, data: np.ndarray, starts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of every row, each row closed by ``end_id``, and where rows start in them."""
        first, end = flat.word_bounds(data, starts)
        hashes = flat.word_hashes(data, first, end)
        distinct, example, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) + len(distinct) > MOST_WORDS:
            self.forget()
        at = np.searchsorted(self.known, distinct)
        fresh = np.append(self.known, np.uint64(0))[at] != distinct
        if fresh.any():
            at = example[fresh]
            self.learn(distinct[fresh], [data[a:b].tobytes().decode() for a, b in zip(first[at].tolist(), end[at].tolist())])
        place = self.place[np.searchsorted(self.known, distinct)][which]
        size = self.starts[place + 1] - self.starts[place]
        word_at = np.searchsorted(first, starts)
        before = np.concatenate([[0], np.cumsum(size)])
        row_at = before[word_at] + np.arange(len(starts))
        inside = np.arange(before[-1]) - np.repeat(before[:-1], size)
        row = np.repeat(np.arange(len(starts) - 1), np.diff(word_at))
        out = np.full(row_at[-1], end_id, np.uint32)
        out[np.repeat(before[:-1] + row, size) + inside] = self.ids[np.repeat(self.starts[place], size) + inside]
        return out, row_at


@lru_cache(maxsize=1)
def word_ids(file: str) -> WordIds:
    """One store of word ids for all tasks that a Python worker runs.

    Encoding stays in the task's own thread, as Spark runs a task on every core already."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordIds(file)


def token_pieces(docs: DataFrame, tokenizer_file: str, length: int = LENGTH, end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """Each document's ids, closed by ``end_id`` and cut after every ``length`` of them."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(tokenizer_file)
        for batch, data, starts in flat.text_slices(batches, "text"):
            ids, row_at = words.of_rows(data, starts, end_id)
            pieces = -(-np.diff(row_at) // length)
            row = np.repeat(np.arange(len(batch)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * length
            size = np.minimum(length, row_at[row + 1] - row_at[row] - start)
            parts = [ids[a : a + n] for a, n in zip((row_at[row] + start).tolist(), size.tolist())]
            key = batch.select(["doc_id", "version"]).take(pa.array(row))
            yield pa.RecordBatch.from_arrays(
                [*key.columns, pa.array(piece, pa.int32()), pa.array(start), pa.array(size),
                 pa.array([zlib.crc32(p.astype("<u4").tobytes()) for p in parts], pa.int64()),
                 pa.array(parts if with_ids else [None] * len(parts), pa.list_(pa.int32()))],
                [*PIECE, "ids"])

    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("version"), "text")
    return keyed.mapInArrow(cut, "doc_id long, version long, piece int, start long, length long, ids_crc32 long, ids array<int>")


def best_fit_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best fit, longest first, for ``counts[length]`` pieces of each length.

    Rows (length, first rank, pieces, pieces per sequence, first sequence, offset): pieces of that
    length from that rank on fill consecutive sequences, so many in each, from that offset on.
    Sequences with equal content are handled as one range, so the work depends on the number of
    lengths, not of pieces.
    """
    plan, spaces, ranges, opened = [], [], {}, 0

    def leave(space: int, first: int, many: int) -> None:
        if space and many:
            if space not in ranges:
                ranges[space] = []
                insort(spaces, space)
            ranges[space].append((first, many))

    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            at = bisect_left(spaces, length)
            if at < len(spaces):
                space = spaces[at]
                first, many = ranges[space].pop()
                if not ranges[space]:
                    del ranges[space], spaces[at]
            else:
                space, first, many = capacity, opened, -(-left // (capacity // length))
                opened += many
            each = space // length
            full = min(many, left // each)
            if full:
                plan.append((length, rank, full * each, each, first, capacity - space))
                leave(space - each * length, first, full)
                rank, left = rank + full * each, left - full * each
            if full < many and left:
                plan.append((length, rank, left, left, first + full, capacity - space))
                leave(space - left * length, first + full, 1)
                left, full = 0, full + 1
            leave(space, first + full, many - full)
    return plan


def pack(pieces: DataFrame, capacity: int = LENGTH) -> DataFrame:
    """Add sequence_id and offset to ``pieces``; sequences fill gaplessly from offset 0."""
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = np.array(sorted(best_fit_plan(counts, capacity)), np.int64).reshape(-1, 6)
    ranked = running_total(pieces.withColumn("one", F.lit(1)), ["length"], [*PIECE[:4], "ids_crc32"], "one", "rank").drop("one")
    most = 1 << 40

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = plan[:, 0] * most + plan[:, 1]
        for batch in batches:
            length, rank = np.asarray(batch["length"]), np.asarray(batch["rank"])
            row = plan[np.searchsorted(keys, length * most + rank, "right") - 1].T
            nth = rank - row[1]
            sequence, offset = row[4] + nth // row[3], row[5] + nth % row[3] * length
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sequence), pa.array(offset)], [*batch.schema.names[:-1], "sequence_id", "offset"])

    schema = ranked.drop("rank").withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema
    return ranked.mapInArrow(place, schema)


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, length: int = LENGTH, end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """Tokenize ``docs`` and pack them into as few sequences of ``length`` tokens as best fit can.

    Needs columns doc_id and text; others are ignored.  A null or empty text is ``end_id`` alone.
    Only documents longer than a sequence are cut, rows that repeat are separate documents, and an
    empty table gives an empty result.  ``tokenizer_file`` defaults to the word tokenizer in the
    folder that TOKENIZER_DIR names.

    Returns per piece doc_id, version (a hash of the text), piece, start, length, ids_crc32, ids
    (null unless ``with_ids``), sequence_id and offset.
    """
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(stored(token_pieces(docs, file, length, end_id, with_ids), "pieces"), length)
