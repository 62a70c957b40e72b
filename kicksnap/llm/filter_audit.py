"""How filters that run one after another interact, for every order they could run in.

A document's failures are a bit mask.  With a cost per mask and filter (0 where it fails, infinite where
it passes) and each filter's position in each order, the least sum of the two over the filters is the
step at which an order removes the document.  Everything asked is then a sum of document counts by mask
and step, so the corpus is counted once, by mask, however many orders there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kicksnap.llm import flat
from kicksnap.llm.counting import codes, codes_in_rows, first_of_each, row_sums, stretches
from kicksnap.llm.work import stored

FILTERS = "ABCDE"
"""A: too short, B: too few distinct words, C: too many capitals, D: holds symbols, E: repeats a text."""
FEWEST_WORDS = 50
LEAST_DISTINCT = 65
"""Percent of a text's words."""
MOST_CAPITALS = 5
"""Percent of a text's characters."""
SYMBOLS = np.isin(np.arange(256), list(b"#$%&*|"))
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def text_failures(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The mask of filters A to D that each row fails (A is the lowest bit)."""
    first, end = flat.word_bounds(data, starts)
    row = np.searchsorted(starts, first, "right") - 1
    word = codes_in_rows(codes(stretches(data[~flat.SPACES[data]], end - first)), row)
    words = np.bincount(row, minlength=len(starts) - 1)
    distinct = np.bincount(row[first_of_each(word)], minlength=len(starts) - 1)
    characters = row_sums(data & 0xC0 != 0x80, starts)
    capitals = row_sums((data >= ord("A")) & (data <= ord("Z")), starts)
    fails = [words < FEWEST_WORDS, 100 * distinct < LEAST_DISTINCT * words, 100 * capitals > MOST_CAPITALS * characters, row_sums(SYMBOLS[data], starts) > 0]
    return sum(f.astype(np.int32) << i for i, f in enumerate(fails))


def failures(docs: DataFrame) -> DataFrame:
    """doc_id, source and the mask of failed filters (``mask``) of every document."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, starts in flat.text_slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(text_failures(data, starts), pa.int32())], [*batch.schema.names[:-1], "mask"])

    text = F.coalesce("text", F.lit(""))
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("source", F.lit("")).alias("source"), F.unhex(F.sha2(text, 256)).alias("digest"), text.alias("text"))
    judged = stored(keyed.mapInArrow(judge, "doc_id long, source string, digest binary, mask int"), "failures")
    copies = judged.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    copy = F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False)).cast("int")
    repeats = F.shiftleft(copy, FILTERS.index("E"))
    return judged.join(stored(copies.select("digest", "first"), "copies"), "digest", "left").select("doc_id", "source", F.col("mask").bitwiseOR(repeats).alias("mask"))


@lru_cache(maxsize=1)
def removal_steps() -> tuple[list[str], np.ndarray, np.ndarray]:
    """All orders, each filter's position in them (from 0), and the position that removes each mask.

    A mask without failures is removed one step after the last.
    """
    orders = ["".join(o) for o in permutations(FILTERS)]
    position = np.array([[o.index(f) for o in orders] for f in FILTERS])
    fails = np.arange(1 << len(FILTERS))[:, None] >> np.arange(len(FILTERS)) & 1
    cost = np.where(fails, 0.0, np.inf)
    step = (cost[:, :, None] + position).min(axis=1)
    return orders, position, np.minimum(step, len(FILTERS)).astype(np.int64)


def count_orders(weights: np.ndarray) -> dict[str, np.ndarray]:
    """COUNTS by order and step, from the documents of each mask: all, good and toxic ones (3 rows)."""
    orders, position, step = removal_steps()
    each, n = np.arange(len(orders)), len(FILTERS)
    gone = np.zeros((3, len(orders), n + 1), np.int64)
    for mask in range(weights.shape[1]):
        gone[:, each, step[mask]] += weights[:, mask, None]
    removed, good, toxic = gone[:, :, :n]
    failing = np.array([weights[0, np.arange(weights.shape[1]) >> f & 1 == 1].sum() for f in range(n)])
    shapley = np.array([removed[each, position[f]].sum() for f in range(n)])
    at = np.argsort(position, axis=0).T
    return {
        "kept": weights[0].sum() - np.cumsum(removed, axis=1), "removed": removed, "redundant": failing[at] - removed,
        "unique_fails": weights[0, 1 << at], "good_lost": good, "toxic_lost": toxic, "shapley": shapley[at]}


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter does at each step of every order, per source.

    ``docs`` needs doc_id, source and text, ``labels`` doc_id, quality and toxic; other columns are
    ignored.  A null text is an empty one and a null source is ``''``.  A document repeats a text if a
    smaller doc_id has an equal one, so rows with one doc_id don't repeat each other, and rows without
    take no part in that.  Repeated labels count if any of them says so.  Empty tables give no rows.

    Returns part (the source), filter_order, step (from 1) and COUNTS: documents kept after the step,
    removed by it, failing its filter but removed before, failing no other filter; good and toxic ones
    removed; and those its filter removes in all orders together.
    """
    said = labels.groupBy("doc_id").agg(*(F.max((F.col(c) == 1).cast("int")).alias(c) for c in ("quality", "toxic")))
    masks = failures(docs).join(stored(said, "labels"), "doc_id", "left").groupBy("source", "mask").agg(
        F.count("*").alias("n"), F.coalesce(F.sum("quality"), F.lit(0)).alias("good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"))
    sources = masks.groupBy("source").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("masks"))

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        orders, steps = removal_steps()[0], len(FILTERS)
        for batch in batches:
            for source, masks in zip(batch["source"].to_pylist(), batch["masks"].to_pylist()):
                weights = np.zeros((3, 1 << steps), np.int64)
                for m in masks:
                    weights[:, m["mask"]] = m["n"], m["good"], m["toxic"]
                counts = count_orders(weights)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([source] * len(orders) * steps), pa.array(np.repeat(orders, steps).tolist()), pa.array(np.tile(np.arange(1, steps + 1, dtype=np.int32), len(orders))),
                     *(pa.array(counts[c].ravel()) for c in COUNTS)], ["part", "filter_order", "step", *COUNTS])

    return sources.mapInArrow(expand, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in COUNTS))
