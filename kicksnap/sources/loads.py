"""Records of loads that bring a table's days up to date.

A load that stops can leave days behind that the table's latest day no longer tells of.  Each load
therefore leaves two empty files below ``<table>/_loads``, which Spark's readers pass over: one
when it starts, named for the day it starts after, and one when all of its days are stored.
Replacing the whole table also replaces its records.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

from kicksnap.sources.folders import create_file, file_names

_STARTED, _FINISHED = ".started", ".finished"


@dataclass(frozen=True)
class Load:
    """A load of all days after ``mark`` (yyyymmdd), which also does what the loads in ``names`` left."""

    mark: int
    names: tuple[str, ...]


def _unfinished(spark: SparkSession, table: str) -> list[str]:
    names = file_names(spark, f"{table}/_loads")
    done = {n.removesuffix(_FINISHED) for n in names if n.endswith(_FINISHED)}
    return [n.removesuffix(_STARTED) for n in names if n.endswith(_STARTED) and n.removesuffix(_STARTED) not in done]


def record_load(spark: SparkSession, table: str, mark: int) -> Load:
    """Record that days from ``mark`` on are being loaded.  Loads that never finished stay open."""
    name = f"{mark}-{uuid.uuid4().hex[:12]}"
    create_file(spark, f"{table}/_loads/{name}{_STARTED}")
    return Load(mark, (name,))


def start_load(spark: SparkSession, table: str, mark: int) -> Load:
    """Record a load of the days after ``mark``.  It starts from the lowest mark of its own and of
    the loads that never finished."""
    record_load(spark, table, mark)
    names = _unfinished(spark, table)
    return Load(min(int(name.split("-")[0]) for name in names), tuple(names))


def finish_load(spark: SparkSession, table: str, load: Load) -> None:
    """Record that the days of ``load`` are stored.  Loads that started after it stay open."""
    for name in set(load.names) & set(_unfinished(spark, table)):
        create_file(spark, f"{table}/_loads/{name}{_FINISHED}")
