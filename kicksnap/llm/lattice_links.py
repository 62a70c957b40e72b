"""Link near-equal embeddings with lattice hashing.

Random projections to eight dimensions are decoded to the nearest point of the E8 lattice, the
densest packing there, in several tables.  A vector also looks into the neighbouring cells that it
lies closest to.  Vectors that meet in a cell are compared by their exact cosine.  The links found
tell the components; all links within a component are then counted exactly, without listing them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kicksnap.llm import flat
from kicksnap.llm.components import connected_components
from kicksnap.llm.vectors import TASK_ROWS, comparable, group_ranges, in_blocks, matrix, unit
from kicksnap.llm.work import stored

COSINE = 0.93
TABLES = 4
NEIGHBOURS = 4
"""Cells next to its own that a vector also enters."""
SCALE = 0.75
"""Cells per unit of distance.  With these values, two vectors whose cosine is exactly 0.93 miss each
other in all tables once in 1,600 times, and those of cosine 0.95 once in 80,000."""


def shortest_steps() -> np.ndarray:
    """The 240 shortest vectors of E8: two whole steps, or eight half steps of even sign."""
    whole = [np.bincount([i, j], [a, b], 8) for i, j in combinations(range(8), 2) for a, b in product((1, -1), repeat=2)]
    half = [np.array(s) / 2 for s in product((1, -1), repeat=8) if np.prod(s) > 0]
    return np.array(whole + half)


STEPS = shortest_steps()


def nearest_lattice_points(x: np.ndarray) -> np.ndarray:
    """The point of E8 nearest to each row: whole numbers of even sum, or those moved by a half."""

    def even_sum(x: np.ndarray) -> np.ndarray:
        near = np.rint(x)
        odd = np.flatnonzero(near.sum(axis=1) % 2)
        off = x[odd] - near[odd]
        worst = np.abs(off).argmax(axis=1)
        near[odd, worst] += np.where(off[np.arange(len(odd)), worst] < 0, -1, 1)
        return near

    whole, half = even_sum(x), even_sum(x - 0.5) + 0.5
    closer = ((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1)
    return np.where(closer[:, None], whole, half)


def lattice_cells(x: np.ndarray, tables: int, neighbours: int) -> np.ndarray:
    """Numbers of the cells that each unit vector enters, in all tables."""
    rng, out = np.random.default_rng(8), []
    room = max(8, x.shape[1])
    for table in range(tables):
        project = np.linalg.qr(rng.normal(size=(room, 8)))[0][: x.shape[1]]
        place = x @ project * (SCALE * np.sqrt(room))
        own = nearest_lattice_points(place)
        closest = np.argsort(-((place - own) @ STEPS.T), axis=1, kind="stable")[:, :neighbours]
        points = np.concatenate([own[:, None], own[:, None] + STEPS[closest]], axis=1)
        cell = np.full(points.shape[:2], table, np.uint64)
        for k in range(8):
            cell = flat.mix(cell * np.uint64(0x9E3779B97F4A7C15) + np.rint(points[:, :, k] * 2).astype(np.int64).view(np.uint64))
        out.append(cell)
    return np.concatenate(out, axis=1).view(np.int64)


def cells(classes: DataFrame, length: int) -> DataFrame:
    """Every cell (cell, key) that the vectors of ``classes`` enter; labels have cells of their own."""

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = lattice_cells(unit(matrix(batch["vector"], length)), TABLES, NEIGHBOURS)
            many = found.shape[1]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(np.asarray(batch["label"]), many)), pa.array(np.repeat(np.asarray(batch["key"]), many)), pa.array(found.ravel())],
                ["label", "key", "cell"])

    entered = classes.select(F.xxhash64("label").alias("label"), "key", "vector").mapInArrow(enter, "label long, key long, cell long")
    return entered.select(F.xxhash64("label", "cell").alias("cell"), "key")


def linked(table: pa.Table, low: int, high: int, length: int, least: float) -> np.ndarray:
    """Which vectors of a group link, as a square of truth values."""
    rows = table.slice(low, high - low)
    x, part = unit(matrix(rows["vector"], length)), np.asarray(rows["part"])
    near = x @ x.T >= least
    if part[0] >= 0:
        near &= part[:, None] != part[None, :]
    else:
        np.fill_diagonal(near, True)
    return near


def find_links(length: int, least: float):
    """Links (a, b) that connect the same vectors as all links within each group do."""

    def find(table: pa.Table) -> pa.Table:
        table = table.sort_by([("group", "ascending"), ("key", "ascending")])
        keys, found = np.asarray(table["key"]), [np.zeros((2, 0), np.int64)]
        for low, high in group_ranges(np.asarray(table["group"])):
            near = linked(table, low, high, length, least)
            name, before = np.arange(high - low), None
            while before is None or (name != before).any():
                before = name
                name = np.minimum(name, np.where(near, name[None, :], high).min(axis=1))
            own = keys[low:high]
            found.append(np.stack([own, own[name]])[:, name != np.arange(high - low)])
        a, b = np.concatenate(found, axis=1)
        return pa.table({"a": a, "b": b})

    return find


def count_links(length: int, least: float):
    """Per vector and group, how many vectors it links with there, copies and itself included."""

    def count(table: pa.Table) -> pa.Table:
        table = table.sort_by("group")
        copies, found = np.asarray(table["copies"]), [np.zeros(0, np.int64)]
        for low, high in group_ranges(np.asarray(table["group"])):
            found.append(linked(table, low, high, length, least) @ copies[low:high])
        return pa.table({"key": table["key"], "links": np.concatenate(found)})

    return count


def dealt(members: DataFrame, classes: DataFrame, cell: str, name: str):
    """The members of every cell with their vectors, in groups of which each task gets several."""
    blocks = stored(in_blocks(members, cell, "key"), name)
    tasks = blocks.count() // TASK_ROWS + 1
    return blocks.join(classes.select("key", "vector", "copies"), "key").groupBy(F.pmod("group", F.lit(tasks)))


def link_vectors(rows: DataFrame, id: str = "vec_id", vector: str = "embedding", label: str = "label", least: float = COSINE) -> DataFrame:
    """Count each vector's links, and name the components that they form.

    Two vectors link if their labels are equal and their cosine, in double precision, is ``least``
    or more.  Needs the columns named; others are ignored.  Rows without a label, and vectors that
    are null, zero, of unusual length or hold a null or non-finite component link with nothing.
    Equal vectors, repeated rows included, link with each other.  An empty table gives an empty result.

    Returns vec_id, n_links, component_id (the smallest vec_id that links reach) and kept (whether
    that is its own).
    """
    rows = rows.select(F.col(id).alias("vec_id"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    fit, length = comparable(rows, "vector")
    keyed = rows.withColumn("key", F.when(fit & F.col("label").isNotNull(), F.xxhash64("label", "vector")))
    classes = stored(keyed.where("key is not null").groupBy("key").agg(
        F.min("vec_id").alias("first"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("vector").alias("vector")), "vector-classes")
    met = dealt(cells(classes, length).distinct(), classes, "cell", "lattice-cells")
    components = connected_components(met.applyInArrow(find_links(length, least), "a long, b long"))
    inside = dealt(components.select(F.col("node").alias("key"), "root"), classes, "root", "component-blocks")
    links = inside.applyInArrow(count_links(length, least), "key long, links long").groupBy("key").agg(F.sum("links").alias("links"))
    named = classes.select("key", "first", "copies").join(components.withColumnRenamed("node", "key"), "key", "left").join(links, "key", "left")
    named = stored(named.select("key", "first", F.coalesce("root", "key").alias("root"), (F.coalesce("links", "copies") - 1).alias("n_links")), "vector-links")
    least_id = named.groupBy("root").agg(F.min("first").alias("component_id"))
    named = named.join(least_id, "root").select("key", "n_links", "component_id")
    out = keyed.select("vec_id", "key").join(named, "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return out.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
