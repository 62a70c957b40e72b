"""Results of the data-quality checks kept for each day, so that a daily run reads only changed days.

Counts of NULLs add up over days.  Repeated keys do too, except that a key may stand in several days.
A dwid ends with its day, so at most one of them is its own; rows anywhere else are strays, and their
keys are kept by name.  Only for those is the key's own day looked up.

Each run adds a folder with the results of the days it checked.  Results hold for the files that a day
consisted of; those of earlier files are passed over.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from functools import reduce
from hashlib import md5
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kicksnap.functions.normalize import date_key
from kicksnap.operators.incremental import rows_of_days
from kicksnap.operators.quality import FACT_NOT_NULL, STAGING_NOT_NULL, UNIQUE_COLUMN
from kicksnap.schemas import PARTITION_COLUMNS
from kicksnap.sources.folders import numbered_subfolders

VERSIONS = "year int, month int, day int, version string"
RESULTS = f"{VERSIONS}, item string, value string, n bigint"
CHECKED, NULLS, REPEATED, STRAY = "checked", "nulls", "repeated", "stray"


def day_versions(table: DataFrame) -> DataFrame:
    """(year, month, day, version) of a table stored by day; the version changes with the day's files."""
    days: dict[tuple, list[str]] = {}
    for file in table.inputFiles():
        parts = dict(p.split("=", 1) for p in unquote(file).split("/") if "=" in p)
        day = tuple(int(parts[c]) if parts[c].lstrip("-").isdigit() else None for c in PARTITION_COLUMNS)
        days.setdefault(day, []).append(file.rsplit("/", 1)[1])
    rows = [(*day, md5("\n".join(sorted(files)).encode()).hexdigest()) for day, files in days.items()]
    return table.sparkSession.createDataFrame(rows, VERSIONS)


def _day_text() -> F.Column:
    """The day a row is stored under as yyyymmdd; NULL if a part is missing."""
    return F.lpad(date_key(*PARTITION_COLUMNS).cast("string"), 8, "0")


def _at_home() -> F.Column:
    """Whether a row's dwid ends with the day it is stored under."""
    return F.coalesce(F.right(F.col(UNIQUE_COLUMN), F.lit(8)) == _day_text(), F.lit(False))


def check_days(table: DataFrame, not_null: Sequence[str]) -> DataFrame:
    """Results (item, value, n and the day) of every day in ``table``."""
    day = list(PARTITION_COLUMNS)
    others = [c for c in not_null if c not in day]
    counts = table.groupBy(*day).agg(*(F.count_if(F.col(c).isNull()).alias(f"n_{c}") for c in others), F.count("*").alias("rows"))
    of_day = [F.when(F.col(c).isNull(), F.col("rows")).otherwise(0).alias(f"n_{c}") for c in not_null if c in day]
    counts = counts.select(*day, *(f"n_{c}" for c in others), *of_day).unpivot(day, [f"n_{c}" for c in not_null], "value", "n")
    nulls = counts.select(F.lit(NULLS).alias("item"), F.substring("value", 3, 99).alias("value"), "n", *day)
    keys = table.where(F.col(UNIQUE_COLUMN).isNotNull()).groupBy(*day, UNIQUE_COLUMN).agg(F.count("*").alias("n")).withColumn("home", _at_home())
    repeated = keys.where("home and n > 1").groupBy(*day).agg(F.count("*").alias("n")).select(F.lit(REPEATED), F.lit(None).cast("string"), "n", *day)
    return nulls.union(repeated).union(keys.where("not home").select(F.lit(STRAY), UNIQUE_COLUMN, "n", *day))


def _results(spark: SparkSession, folder: str) -> DataFrame:
    runs = numbered_subfolders(spark, folder, "run")
    return spark.read.schema(RESULTS).parquet(*(f"{folder}/run={n}" for n in runs)) if runs else spark.createDataFrame([], RESULTS)


def check_changed_days(table: DataFrame, not_null: Sequence[str], folder: str) -> DataFrame:
    """Bring the results in ``folder`` up to date.  Returns (column_name, test, failures) for all of ``table``.

    ``table`` is stored by day.  Days whose files were checked before are not read again, unless they are
    the own day of a stray key."""
    spark, day = table.sparkSession, list(PARTITION_COLUMNS)
    versions = day_versions(table)
    checked = {r["version"] for r in _results(spark, folder).where(F.col("item") == CHECKED).select("version").collect()}
    changed = [r for r in versions.collect() if r["version"] not in checked]
    if changed:
        fresh = spark.createDataFrame(changed, VERSIONS)
        found = check_days(rows_of_days(table, changed), not_null)
        same_day = reduce(Column.__and__, (found[c].eqNullSafe(fresh[c]) for c in day))
        found = found.join(F.broadcast(fresh), same_day).select(*(fresh[c] for c in fresh.columns), "item", "value", "n")
        done = fresh.select("*", F.lit(CHECKED), F.lit(None).cast("string"), F.lit(0).cast("long"))
        found.union(done).write.parquet(f"{folder}/run={time.time_ns()}")
    known = _results(spark, folder).join(F.broadcast(versions.select("version")), "version", "left_semi")
    nulls = known.where(F.col("item") == NULLS).groupBy("value").agg(F.sum("n").alias("failures")).select(F.col("value").alias("column_name"), F.lit("not_null").alias("test"), "failures")
    strays = known.where(F.col("item") == STRAY).groupBy("value").agg(F.sum("n").alias("n"))
    homes = F.broadcast(versions.withColumn("own_day", _day_text()))
    homes = known.where(F.col("item") == STRAY).select("value").join(homes, F.right("value", F.lit(8)) == F.col("own_day")).select(*day).distinct().collect()
    total = known.where(F.col("item") == REPEATED).select("n")
    if homes:
        rows = rows_of_days(table, homes).where(_at_home())
        own = rows.join(strays, rows[UNIQUE_COLUMN] == strays["value"], "left_semi").groupBy(UNIQUE_COLUMN).agg(F.count("*").alias("own"))
        strays = strays.join(own, strays["value"] == own[UNIQUE_COLUMN], "left").where("coalesce(own, 0) < 2").select((F.col("n") + F.coalesce("own", F.lit(0))).alias("n"))
    total = total.union(strays.where("n > 1").select(F.lit(1).cast("long"))).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("failures"))
    return total.select(F.lit(UNIQUE_COLUMN).alias("column_name"), F.lit("unique").alias("test"), "failures").union(nulls)


def stored_quality_report(staging: DataFrame, fact: DataFrame, results: str) -> DataFrame:
    """``quality_report`` of tables stored by day, from results kept below ``results``."""
    parts = [check_changed_days(table, columns, f"{results}/{model}").select(F.lit(model).alias("model"), "column_name", "test", "failures")
             for model, table, columns in (("staging", staging, STAGING_NOT_NULL), ("fact", fact, FACT_NOT_NULL))]
    return parts[0].union(parts[1]).withColumn("passed", F.col("failures") == 0)
