"""Replace days of a stored table so that a stop at any moment loses nothing.

Parquet folders have no transactions, and day partitions are replaced one after another.  The new days
are therefore first written whole to ``<table>/_merges/<name>``, which Spark's readers pass over.  An
empty file ``<name>.published`` then makes all of them valid at once: from there on ``stored_rows`` takes
those days from the merge.  Only then are the partitions themselves replaced, after which ``<name>.placed``
ends the merge.  If that stops half-way, readers still see every new day, and the next writer completes it.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kicksnap.operators.incremental import partition_metadata_only
from kicksnap.schemas import PARTITION_COLUMNS
from kicksnap.sources.folders import create_file, file_names, path_exists, read_file, remove_own_folder
from kicksnap.sources.sinks import clear_partition, write_full, write_touched_partitions

Day = tuple[int | None, ...]


def in_days(days: list[Day]) -> F.Column:
    """Whether a row's date parts are one of ``days``; a NULL part equals a NULL part.

    Made of literals on partition columns, so that Spark reads only the folders that it needs."""
    def same(day: Day) -> str:
        return " AND ".join(f"{c} IS NULL" if v is None else f"{c} <=> {v}" for c, v in zip(PARTITION_COLUMNS, day))

    return F.expr(" OR ".join(f"({same(day)})" for day in days) or "false")


def _unplaced(spark: SparkSession, table: str) -> list[str]:
    names = set(file_names(spark, f"{table}/_merges"))
    return sorted(n.removesuffix(".published") for n in names if n.endswith(".published") and n.replace(".published", ".placed") not in names)


def _days(spark: SparkSession, table: str, name: str) -> list[Day]:
    return [tuple(day) for day in json.loads(read_file(spark, f"{table}/_merges/{name}.days")[0])]


def stored_rows(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """The rows of ``table``, with days that a stopped merge has published but not put in place."""
    read = spark.read.schema(schema)
    rows = read.parquet(table)
    for name in _unplaced(spark, table):
        rows = rows.where(~in_days(_days(spark, table, name))).unionByName(read.parquet(f"{table}/_merges/{name}"))
    return rows


def merged_days(rows: DataFrame) -> set[Day]:
    """The days in the folder of a merge, which has a partition only for days with rows, so none is read."""
    with partition_metadata_only(rows.sparkSession):
        return {tuple(day) for day in rows.select(*PARTITION_COLUMNS).distinct().collect()}


def place_merges(spark: SparkSession, table: str, schema: StructType) -> None:
    """Put published days in place.  Doing it again does no harm."""
    for name in _unplaced(spark, table):
        rows = spark.read.schema(schema).parquet(f"{table}/_merges/{name}")
        held = merged_days(rows)
        if held:
            write_touched_partitions(rows, table)
        for day in _days(spark, table, name):
            if day not in held:
                clear_partition(spark, table, rows.schema, day)
        create_file(spark, f"{table}/_merges/{name}.placed")


def was_published(spark: SparkSession, table: str, batch: str) -> bool:
    """Whether ``table`` has taken a merge of this ``batch``, be it in place yet or not."""
    return any(n.partition("-")[2] == f"{batch}.published" for n in file_names(spark, f"{table}/_merges"))


def publish_days(spark: SparkSession, rows: DataFrame, table: str, days: list[Row], batch: str = "") -> str:
    """Write ``rows``, which may read ``table``, and make them all that is stored of their own days and of
    ``days``.  They are put in place by ``place_merges``.  Returns the folder written."""
    name = f"{uuid.uuid4().hex[:12]}-{batch}" if batch else uuid.uuid4().hex[:12]
    folder = f"{table}/_merges/{name}"
    write_full(rows, folder)
    written = merged_days(spark.read.schema(rows.schema).parquet(folder))
    create_file(spark, f"{folder}.days", json.dumps(sorted(written | {tuple(d) for d in days}, key=str)))
    create_file(spark, f"{folder}.published")
    return folder


def replace_days(spark: SparkSession, rows: DataFrame, table: str, days: list[Row], batch: str = "") -> None:
    """``publish_days`` and put them in place.  Merges that stopped must have been placed before ``rows``
    was made from the table."""
    folder = publish_days(spark, rows, table, days, batch)
    place_merges(spark, table, rows.schema)
    remove_own_folder(spark, folder)


def replace_table(spark: SparkSession, rows: DataFrame, table: str) -> None:
    """Make ``rows`` all that ``table`` holds.  Readers see its old rows until the new ones are complete."""
    if not path_exists(spark, f"{table}/_SUCCESS"):
        write_full(rows, table)
        return
    place_merges(spark, table, rows.schema)
    days = stored_rows(spark, table, rows.schema).select(*PARTITION_COLUMNS).distinct().collect()
    replace_days(spark, rows, table, days)
