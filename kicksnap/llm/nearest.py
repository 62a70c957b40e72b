"""Nearest neighbours by inner product, with multiprobe p-stable hashing.

One more component gives all vectors the same length, which turns the largest inner product into the
smallest distance.  Projections on normally distributed directions, cut into steps, then hash near
vectors into the same or nearby buckets.  How far a neighbour's projections lie from the query's is
known in distribution, so a query visits buckets in the order of the chance that they hold a
neighbour, until the chances add up to the wanted recall.  Candidates of all tables are ranked by
their exact inner product.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kicksnap.llm import flat
from kicksnap.llm.vectors import TASK_ROWS, comparable, group_ranges, matrix
from kicksnap.llm.work import stored

TABLES = 2
FUNCTIONS = 3
"""Projections that make one bucket."""
STEP = 1.4
"""Width of a bucket, in distances of a neighbour."""
REACH = 3
"""Steps to either side within which a neighbour's projection lies, but for one in ten thousand."""
RECALL = 0.96
"""Chance that a neighbour at the fitted distance lies in a visited bucket of some table."""
FIT_QUERIES = 64
"""Queries whose true neighbours tell how far neighbours lie."""
BLOCK = 4096
"""Rows, and queries, of a bucket that are compared in one piece."""

NORMAL = np.linspace(-9, 9, 8193)
BELOW = np.array([0.5 * (1 + math.erf(x / math.sqrt(2))) for x in NORMAL])
FOUND = "query_id long, vec_id long, score double"


def best_pairs(queries: np.ndarray, query_ids: np.ndarray, x: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's ``k`` largest inner products: query numbers, row numbers and products.

    A fast product finds the candidates; those that rounding could bring in are computed again, one
    by one, so that a pair's score doesn't depend on the rows compared along with it.  Rows that
    repeat an id take one place, with the largest product.
    """
    own = [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
    found = [own]
    by_id = np.argsort(ids, kind="stable")
    cuts = np.flatnonzero(np.append(True, np.diff(ids[by_id]) != 0)) if len(ids) else by_id
    repeated = len(cuts) < len(ids)
    slack = 1e-12 * np.sqrt((x * x).sum(axis=1).max()) if len(x) else 0.0
    for a in range(0, len(queries), 256):
        q = queries[a : a + 256]
        near = q @ x.T
        near[query_ids[a : a + 256, None] == ids[None, :]] = -np.inf
        each = np.maximum.reduceat(near[:, by_id], cuts, axis=1) if repeated else near
        last = np.partition(each, -k, axis=1)[:, -k] if len(cuts) > k else np.full(len(q), -np.inf)
        last = last - slack * np.sqrt((q * q).sum(axis=1))
        i, j = np.nonzero((near >= last[:, None]) & (near > -np.inf))
        score = (q[i] * x[j]).sum(axis=1)
        if repeated:
            order = np.lexsort((-score, ids[j], i))
            i, j, score = i[order], j[order], score[order]
            new = np.append(True, (np.diff(i) != 0) | (np.diff(ids[j]) != 0))[: len(i)]
            i, j, score = i[new], j[new], score[new]
        order = np.lexsort((ids[j], -score, i))
        i, j, score = i[order], j[order], score[order]
        first = np.searchsorted(i, np.arange(len(q)))
        top = np.arange(len(i)) - first[i] < k
        found.append([i[top] + a, j[top], score[top]])
    return tuple(np.concatenate(c) for c in zip(*found))


def search_groups(length: int, k: int):
    """The best pairs of the rows and queries in each group."""

    def search(table: pa.Table) -> pa.Table:
        table = table.sort_by("group")
        ids, asks = np.asarray(table["vec_id"]), np.asarray(table["asks"])
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        for low, high in group_ranges(np.asarray(table["group"])):
            x, ask, own = matrix(table["vector"].slice(low, high - low), length), asks[low:high], ids[low:high]
            i, j, score = best_pairs(x[ask], own[ask], x[~ask], own[~ask], k)
            found.append((own[ask][i], own[~ask][j], score))
        a, b, score = (np.concatenate(c) for c in zip(*found))
        return pa.table({"query_id": a, "vec_id": b, "score": score})

    return search


def top(found: DataFrame, k: int) -> DataFrame:
    """Rank each query's pairs, of which several tables may have found the same; an id takes one place."""
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search(rows: DataFrame, probes: DataFrame, length: int, k: int) -> DataFrame:
    """The ``k`` best rows for each query among the buckets that it visits.

    Both have bucket, vec_id and vector.  Rows and queries of a bucket are cut into parts of bounded
    size, of which every pair meets.
    """
    size = lambda df, name: df.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK).alias(name))
    parts = stored(size(rows, "row_parts").join(size(probes, "query_parts"), "bucket"), "bucket-parts")

    def deal(df: DataFrame, own: str, other: str, asks: bool) -> DataFrame:
        dealt = df.join(parts, "bucket").withColumn("own", F.pmod(F.xxhash64("vec_id"), own))
        dealt = dealt.withColumn("other", F.explode(F.expr(f"sequence(0L, {other} - 1)")))
        pair = ["other", "own"] if asks else ["own", "other"]
        return dealt.select(F.xxhash64("bucket", *pair).alias("group"), "vec_id", F.lit(asks).alias("asks"), "vector")

    both = deal(rows, "row_parts", "query_parts", False).union(deal(probes, "query_parts", "row_parts", True))
    tasks = parts.agg(F.sum(F.col("row_parts") * F.col("query_parts"))).first()[0] or 1
    tasks = min(tasks, rows.count() // TASK_ROWS + 1)
    return top(both.groupBy(F.pmod("group", F.lit(tasks))).applyInArrow(search_groups(length, k), FOUND), k)


def neighbour_distance(rows: DataFrame, queries: DataFrame, length: int, longest: float, k: int) -> float:
    """How far the ``k``-th neighbour lies for nine tenths of a few queries, found among all rows.

    Distances are those of vectors brought to the length ``longest``.
    """
    asked = queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(FIT_QUERIES).toArrow()
    q, ids = matrix(asked["vector"], length), np.asarray(asked["vec_id"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            i, j, score = best_pairs(q, ids, matrix(batch["vector"], length), np.asarray(batch["vec_id"]), k)
            yield pa.RecordBatch.from_arrays([pa.array(i), batch["vec_id"].take(pa.array(j)), pa.array(score)], ["query", "vec_id", "score"])

    best = Window.partitionBy("query").orderBy(F.desc("score"))
    found = rows.mapInArrow(scan, "query long, vec_id long, score double").groupBy("query", "vec_id").agg(F.max("score").alias("score"))
    found = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    last = {r["query"]: r["score"] for r in found.groupBy("query").agg(F.min("score").alias("score")).collect()}
    norm = np.sqrt((q * q).sum(axis=1))
    far = [math.sqrt(max(0.0, 2 * longest * (longest - s / norm[i]))) for i, s in last.items()]
    return max(float(np.quantile(far, 0.9)) if far else longest, longest * 1e-3)


class Buckets:
    """Hash functions for vectors of equal length ``longest`` whose neighbours lie ``near``."""

    def __init__(self, length: int, longest: float, near: float):
        rng = np.random.default_rng(20)
        self.longest, self.step = longest, STEP * near
        self.directions = rng.normal(size=(TABLES, length + 1, FUNCTIONS))
        self.shift = rng.random((TABLES, FUNCTIONS))
        self.moves = np.array(list(product(range(-REACH, REACH + 1), repeat=FUNCTIONS)))

    def places(self, x: np.ndarray, table: int) -> np.ndarray:
        return x @ self.directions[table] / self.step + self.shift[table]

    def number(self, cells: np.ndarray, table: int) -> np.ndarray:
        out = np.full(cells.shape[:-1], table, np.uint64)
        for k in range(FUNCTIONS):
            out = flat.mix(out * np.uint64(0x9E3779B97F4A7C15) + cells[..., k].astype(np.int64).view(np.uint64))
        return out.view(np.int64)

    def of_rows(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each row's bucket in every table: row numbers and buckets."""
        rest = np.sqrt(np.maximum(0, self.longest**2 - (x * x).sum(axis=1, keepdims=True)))
        x = np.concatenate([x, rest], axis=1)
        found = [self.number(np.floor(self.places(x, t)), t) for t in range(TABLES)]
        return np.tile(np.arange(len(x)), TABLES), np.concatenate(found)

    def of_queries(self, q: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The buckets that each query visits, likeliest first: query numbers and buckets."""
        q = q * (self.longest / np.sqrt((q * q).sum(axis=1, keepdims=True)))
        q = np.concatenate([q, np.zeros((len(q), 1))], axis=1)
        wanted = 1 - (1 - RECALL) ** (1 / TABLES)
        rows, found = [], []
        for table in range(TABLES):
            place = self.places(q, table)
            own = np.floor(place)
            edge = (own - place)[:, :, None] + np.arange(-REACH, REACH + 2)
            chance = np.diff(np.interp(edge * STEP, NORMAL, BELOW), axis=2)
            each = np.prod([chance[:, k, self.moves[:, k] + REACH] for k in range(FUNCTIONS)], axis=0)
            order = np.argsort(-each, axis=1, kind="stable")
            before = np.cumsum(np.take_along_axis(each, order, axis=1), axis=1)
            before = np.concatenate([np.zeros((len(q), 1)), before[:, :-1]], axis=1)
            row, nth = np.nonzero(before < wanted)
            rows.append(row)
            found.append(self.number(own[row] + self.moves[order[row, nth]], table))
        return np.concatenate(rows), np.concatenate(found)


def hashed(rows: DataFrame, length: int, numbers) -> DataFrame:
    """Rows (bucket, vec_id, vector), one for each bucket that ``numbers`` gives a vector."""

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, len(batch), 1024):
                part = batch.slice(a, 1024)
                row, bucket = numbers(matrix(part["vector"], length))
                yield pa.RecordBatch.from_arrays([pa.array(bucket), *part.take(pa.array(row)).columns], ["bucket", "vec_id", "vector"])

    return rows.mapInArrow(enter, f"bucket long, vec_id long, vector {rows.schema['vector'].dataType.simpleString()}")


def nearest(rows: DataFrame, asks: str, k: int = 20, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """For each row that meets the condition ``asks``, the ``k`` other rows of largest inner product.

    Needs the columns named; others are ignored.  Vectors that are null, zero, of unusual length or
    hold a null or non-finite component take no part, nor do rows without an id.  A row is never its
    own neighbour, and ids that repeat count as one row.  Ties go to the smaller id.  Queries for which hashing finds fewer
    than ``k`` rows are compared with all rows.  An empty table gives an empty result.

    Returns query_id, rank (from 1), vec_id and score, the inner product in double precision.
    """
    fit, length = comparable(rows, vector)
    rows = rows.where(fit & F.col(id).isNotNull())
    queries = rows.where(asks).select(F.col(id).cast("long").alias("vec_id"), F.col(vector).alias("vector"))
    rows = rows.select(F.col(id).cast("long").alias("vec_id"), F.col(vector).alias("vector"))
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    longest = math.sqrt(rows.agg(F.max(square)).first()[0] or 1.0)
    buckets = Buckets(length, longest, neighbour_distance(rows, queries, length, longest, k))
    found = stored(search(stored(hashed(rows, length, buckets.of_rows), "hashed-rows"), stored(hashed(queries, length, buckets.of_queries), "probes"), length, k), "neighbours")
    short = queries.join(found.where(F.col("rank") == k), F.col("query_id") == queries["vec_id"], "left_anti")
    short = stored(short.select(F.lit(0).cast("long").alias("bucket"), "vec_id", "vector"), "short-of-neighbours")
    if short.isEmpty():
        return found
    rest = search(rows.select(F.lit(0).cast("long").alias("bucket"), "vec_id", "vector"), short, length, k)
    return found.join(short, found["query_id"] == short["vec_id"], "left_anti").union(rest)
