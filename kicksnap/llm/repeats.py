"""Find windows of text that occur more than once, and cut what they cover out of the texts.

Every document's windows are cut into runs that share their least gram hash (``flat``).  Equal
windows always fall into runs of the same hash, so one shuffle of small run records replaces a
shuffle of every window: runs that repeat as a whole are settled at once, runs whose hash occurs
nowhere else can hold no repeat, and only the ``open`` rest has its text compared.

A document is known by ``doc_id`` and a hash of its text, both of which may repeat: equal rows are
separate documents with equal text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kicksnap.llm import flat
from kicksnap.llm.work import same, stored, with_partner

DOC = ["doc_id", "version"]
Units = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def byte_units(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return flat.BYTE_CODES[data], starts


def word_units(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash per word, and each row's first word."""
    first, end = flat.word_bounds(data, starts)
    return flat.word_hashes(data, first, end), np.searchsorted(first, starts)


def versioned(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("version"), "text")


def find_runs(docs: DataFrame, units: Units, window: int, gram: int) -> DataFrame:
    """All runs of windows: doc_id, version, first window, windows, least, stretch, within."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, starts in flat.text_slices(batches, "text"):
            row, first, windows, least, stretch, within = flat.runs_of_equal_minimum(*units(data, starts), window, gram)
            ids = batch.select(DOC).take(pa.array(row))
            yield pa.RecordBatch.from_arrays(
                [*ids.columns, pa.array(first, pa.int32()), pa.array(windows, pa.int32()), pa.array(least), pa.array(stretch), pa.array(within)],
                [*DOC, "first", "windows", "least", "stretch", "within"])

    return docs.mapInArrow(cut, "doc_id long, version long, first int, windows int, least long, stretch long, within boolean")


def judge_runs(runs: DataFrame) -> DataFrame:
    """Runs that hold or may hold a repeat, with ``whole`` (every window repeats), ``open`` (its
    windows must be compared) and ``rivals`` (distinct runs to compare under the same hash).

    One example of every repeated run takes part in comparisons when an open run has its hash.
    """
    kinds = runs.groupBy("least", "stretch").agg(
        F.count("*").alias("n"), F.max("within").alias("within"), F.min(F.struct(*DOC, "first")).alias("example"))
    hashes = kinds.groupBy("least").agg(
        F.sum("n").alias("total"), F.count("*").alias("rivals"), F.min("n").alias("fewest"), F.max("within").alias("any_within")
    ).where("total > 1 or any_within")
    known = kinds.join(hashes, "least").select(
        "least", "stretch", "rivals", (F.col("n") > 1).alias("whole"),
        ((F.col("n") == 1) & ((F.col("total") > 1) | F.col("within"))).alias("open"),
        F.when((F.col("n") > 1) & (F.col("fewest") == 1), F.col("example")).alias("example")).where("whole or open")
    return runs.join(known, ["least", "stretch"]).select(
        *DOC, "first", "windows", "least", "rivals", "whole", "open",
        F.coalesce(F.struct(*DOC, "first") == F.col("example"), F.lit(False)).alias("example"))


def whole_spans(judged: DataFrame, window: int) -> DataFrame:
    return judged.where("whole").select(*DOC, F.col("first").alias("start"), (F.col("first") + F.col("windows") - 1 + window).alias("stop"))


def with_lists(docs: DataFrame, rows: DataFrame, fields: list[str], how: str) -> DataFrame:
    """``docs`` with the ``rows`` of each as a list ``of`` structs; a list is no longer than its text."""
    lists = rows.groupBy(*DOC).agg(F.collect_set(F.struct(*fields)).alias("of"))
    if how == "inner":
        docs = with_partner(docs, rows, DOC)
    return docs.join(lists, same(docs, lists, DOC), how).select(*(docs[c] for c in docs.columns), "of")


def covered(length: int, spans: np.ndarray) -> np.ndarray:
    """Which of ``length`` places lie in one of the (start, stop) rows of ``spans``."""
    edge = np.zeros(length + 1, np.int32)
    np.add.at(edge, spans[:, 0], 1)
    np.add.at(edge, spans[:, 1], -1)
    return np.cumsum(edge[:-1]) > 0


def list_rows(column: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Row offsets and the fields of a list-of-structs column; a null list is an empty one."""
    sizes = np.asarray(pa.compute.fill_null(pa.compute.list_value_length(column), 0), np.int64)
    return np.concatenate([[0], np.cumsum(sizes)]), [np.asarray(f) for f in pa.compute.list_flatten(column).flatten()]


def joined_words(text: np.ndarray, first: np.ndarray, end: np.ndarray) -> bytes:
    """The words [first, end) of ``text``, white space written as blanks, with one between words."""
    if not len(first):
        return b""
    stop = end + 1
    stop[-1] -= 1
    edge = np.zeros(len(text) + 1, np.int8)
    edge[first] += 1
    edge[stop] -= 1
    return text[np.cumsum(edge[:-1], dtype=np.int8) > 0].tobytes()


def cut_spans(docs: DataFrame, spans: DataFrame, by_word: bool, with_text: bool) -> DataFrame:
    """Remove every span from its document.

    Returns the columns of ``docs`` but for text, n_units (bytes or words), n_removed, n_spans (maximal
    removed runs), kept_sha256 and, if asked for, kept_text.  Kept words are joined by one blank.  Bytes
    of a character that was cut in two are left out of kept_text, but count in the digest.
    """
    keys = docs.drop("text")
    added = ["n_units", "n_removed", "n_spans", "kept_sha256", "kept_text"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, starts in flat.text_slices(batches, "text"):
            at, fields = list_rows(batch.column("of"))
            spans = np.stack(fields, axis=1) if fields and len(fields[0]) else np.zeros((0, 2), np.int64)
            rows = []
            if by_word:
                first, end = flat.word_bounds(data, starts)
                word_at = np.searchsorted(first, starts)
                data = np.where(flat.SPACES[data], np.uint8(0x20), data)
            for i in range(len(batch)):
                text = data[starts[i] : starts[i + 1]]
                n = int(word_at[i + 1] - word_at[i]) if by_word else len(text)
                gone = covered(n, spans[at[i] : at[i + 1]])
                if by_word:
                    left = np.flatnonzero(~gone) + word_at[i]
                    kept = joined_words(text, first[left] - starts[i], end[left] - starts[i])
                else:
                    kept = text[~gone].tobytes()
                runs = np.count_nonzero(gone[1:] & ~gone[:-1]) + int(n > 0 and gone[0])
                rows.append((n, np.count_nonzero(gone), runs, hashlib.sha256(kept).hexdigest(), kept.decode("utf-8", "ignore") if with_text else None))
            n, gone, runs, digest, kept = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names), *(pa.array(x, pa.int64()) for x in (n, gone, runs)), pa.array(digest), pa.array(kept, pa.string())],
                [*names, *added])

    names, schema = keys.columns, keys.schema
    for name, kind in zip(added, ["long", "long", "long", "string", "string"]):
        schema = schema.add(name, kind)
    return with_lists(docs, spans, ["start", "stop"], "left").mapInArrow(cut, schema)


def repeats(docs: DataFrame, units: Units, window: int, gram: int, name: str) -> DataFrame:
    return stored(judge_runs(stored(find_runs(docs, units, window, gram), f"{name}-runs")), f"{name}-judged")
