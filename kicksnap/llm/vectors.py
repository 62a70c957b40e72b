"""Vector columns: which rows can be compared, and dealing them to groups of bounded size."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK = 1024
"""Vectors of a cell that are compared in one piece; larger cells are compared piece by piece."""
TASK_ROWS = 20_000


def comparable(rows: DataFrame, vector: str) -> tuple[Column, int]:
    """A condition for rows whose vector can be compared, and the number of components.

    Vectors that are null, zero, or hold a null or non-finite component take no part, nor do those
    of another length than most.
    """
    lengths = rows.where(F.size(vector) > 0).groupBy(F.size(vector).alias("length")).count()
    most = lengths.orderBy(F.desc("count"), "length").first()
    length = most["length"] if most else 1
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.coalesce((F.size(vector) == length) & finite & F.exists(vector, lambda x: x != 0), F.lit(False)), length


def matrix(column: pa.Array | pa.ChunkedArray, length: int) -> np.ndarray:
    """One row of doubles per vector."""
    flat = pa.compute.list_flatten(column)
    return np.asarray(flat, np.float64).reshape(-1, length)


def unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def in_blocks(members: DataFrame, cell: str, member: str) -> DataFrame:
    """Deal the members of every ``cell`` with two or more to groups in which all pairs meet once.

    A cell of up to BLOCK members is one group.  A larger one is cut into parts, and each pair of
    parts is a group; there, only members of different parts (``part``) are to be compared.  Adds
    ``job``, which says what to group by so that tasks are of even size, ``group`` and ``part``.
    """
    sizes = members.groupBy(cell).agg(F.count("*").alias("_n")).where("_n > 1")
    parts = members.join(sizes, cell).withColumn("_parts", F.ceil(F.col("_n") / BLOCK))
    parts = parts.withColumn("part", F.pmod(F.xxhash64(member), "_parts"))
    parts = parts.withColumn("_other", F.explode(F.expr("sequence(0L, _parts - 1)")))
    group = F.xxhash64(cell, F.least("part", "_other"), F.greatest("part", "_other"))
    part = F.when(F.col("part") != F.col("_other"), F.col("part")).otherwise(-1)
    return parts.withColumns({"group": group, "part": part}).drop("_n", "_parts", "_other", cell)


def group_ranges(group: np.ndarray) -> list[tuple[int, int]]:
    """Row ranges of equal neighbours."""
    cuts = np.flatnonzero(np.append(True, group[1:] != group[:-1])) if len(group) else np.zeros(0, np.int64)
    return list(zip(cuts.tolist(), np.append(cuts[1:], len(group)).tolist()))
