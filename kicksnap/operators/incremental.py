"""Incremental state: the high-water mark and the two upserts (by snapshot key and by brand and id).

Plain Parquet has no MERGE, so an upsert is two joins on the key: the target left-joined to the
batch (a target row with a matching batch row takes the batch row, one copy per target row;
NULL keys never match), and the batch rows whose key is not in the target (an anti join against
the target's distinct keys).  A left join, unlike a full outer one, lets AQE split a skewed
partition -- a key repeated across a large share of the target, or many NULL keys -- and the
distinct keys collapse repeats map-side before the anti join.  The batch is read by both joins,
so callers pass a stored or materialized batch; the target's second read is its key columns only.
The batch must hold at most one row per key that exists in the target.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from kicksnap.functions.normalize import date_key
from kicksnap.schemas import PARTITION_COLUMNS

_T, _S, _HIT = "__t_", "__s_", "__s_present"


def high_water_mark(target: DataFrame) -> DataFrame:
    """One row, ``mark``: the greatest yyyymmdd key over rows with all three parts set, else 0."""
    key = date_key("year", "month", "day")
    return target.agg(F.coalesce(F.max(key), F.lit(0)).cast("int").alias("mark"))


@contextmanager
def partition_metadata_only(spark: SparkSession):
    """Let Spark answer distinct or greatest partition values from the partition listing alone."""
    key = "spark.sql.optimizer.metadataOnly"
    before = spark.conf.get(key, "false")
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def mark_value(target: DataFrame) -> int:
    """The high-water mark as a Python int, so later filters become literals pushed to the scan.

    On a stored table partitioned by year, month and day, Spark answers the maximum from the
    partition listing alone (its metadata-only rule) and opens no data file, so the cost does not
    grow with the table.  That is exact because these jobs only write partitions that hold rows;
    a day folder holding nothing but empty files would count as a day.  A table whose date parts
    are ordinary columns is scanned as usual."""
    with partition_metadata_only(target.sparkSession):
        return int(high_water_mark(target).first()["mark"])


class DuplicateMergeKeyError(ValueError):
    """Two batch rows would overwrite the same target row."""


def check_single_match(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> None:
    """Raise when two batch rows share a key that exists in the target (NULL keys never match)."""
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    repeated = batch.where(not_null).groupBy(*keys).count().where(F.col("count") > 1).select(*keys)
    clash = repeated.join(target.select(*keys).where(not_null).distinct(), list(keys), "left_semi")
    sample = clash.limit(1).collect()
    if sample:
        raise DuplicateMergeKeyError(f"two batch rows match target key {sample[0].asDict()}")


def merge_upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str], check: bool = True) -> DataFrame:
    """Upsert ``batch`` into ``target`` on ``keys``: matches overwritten, new keys inserted,
    nothing deleted.  Columns come out in the target's order."""
    if check:
        check_single_match(target, batch, keys)
    cols = target.columns
    t = target.select([F.col(c).alias(_T + c) for c in cols])
    s = batch.select([F.col(c).alias(_S + c) for c in cols]).withColumn(_HIT, F.lit(True))
    cond = reduce(lambda a, b: a & b, [t[_T + k] == s[_S + k] for k in keys])
    hit = F.col(_HIT).isNotNull()
    kept = t.join(s, cond, "left").select([F.when(hit, F.col(_S + c)).otherwise(F.col(_T + c)).alias(c)
                                           for c in cols])
    known = target.select([F.col(k).alias(_T + k) for k in keys]).distinct()
    new_cond = reduce(lambda a, b: a & b, [F.col(_S + k) == F.col(_T + k) for k in keys])
    added = batch.select([F.col(c).alias(_S + c) for c in cols]).join(known, new_cond, "left_anti") \
        .select([F.col(_S + c).alias(c) for c in cols])
    return kept.unionByName(added)


def merge_current(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Latest-state upsert keyed by (brand, id)."""
    return merge_upsert(target, batch, ["brand", "id"])


def merge_snapshot(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Daily-fact upsert keyed by (id, dwid)."""
    return merge_upsert(target, batch, ["id", "dwid"])


def touched_days(batch: DataFrame) -> DataFrame:
    """Distinct (year, month, day) of a batch: the partitions an upsert rewrites."""
    return batch.select("year", "month", "day").distinct()


def rows_of_days(table: DataFrame, days: Sequence[Row]) -> DataFrame:
    """Rows of ``table`` in the given days (NULL parts match NULL parts).

    The days become a literal filter on the partition columns, so only those day folders are
    listed and read."""
    def same(day: Row) -> str:
        return " AND ".join(f"{c} IS NULL" if day[c] is None else f"{c} = {day[c]}" for c in PARTITION_COLUMNS)

    return table.where(" OR ".join(f"({same(day)})" for day in days) or "false")
