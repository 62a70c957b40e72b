"""Rebuild a range of stored days from all their scrapes, late and corrected ones included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kicksnap.functions.normalize import date_key
from kicksnap.operators.incremental import rows_of_days, touched_days
from kicksnap.plans.daily_run import TablePaths, matching_days, merge_into_fact
from kicksnap.plans.fact import daily_fact
from kicksnap.plans.listing_queries import raw_scan
from kicksnap.plans.size_queries import chart as size_chart
from kicksnap.plans.staging import stage_listings
from kicksnap.plans.table_queries import facts, staged
from kicksnap.rules import INTENDED, Rules
from kicksnap.schemas import PARTITION_COLUMNS, STAGING_COLUMNS, STAGING_SCHEMA
from kicksnap.session import new_work_dir
from kicksnap.sources.loads import finish_load, record_load
from kicksnap.sources.locks import sole_writer
from kicksnap.sources.merges import place_merges, replace_days
from kicksnap.sources.sinks import materialize, write_full
from kicksnap.sources.tables import read_fact, read_staging


def scrapes_between(raw: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Scrapes of the days ``first`` to ``last``, both included, by a filter that reaches the scan."""
    start, end = (F.lit(f"{day} 00:00:00").cast("timestamp_ntz") for day in (first, last + dt.timedelta(days=1)))
    return raw.where((F.col("loaded_at") >= start) & (F.col("loaded_at") < end))


def _key(day: dt.date) -> int:
    return day.year * 10000 + day.month * 100 + day.day


def replace_staged_days(spark: SparkSession, rebuilt: DataFrame, path: str, first: dt.date, last: dt.date) -> None:
    """Let ``rebuilt`` take the place of all staged rows dated from ``first`` to ``last`` and of any other
    row with the dwid of a rebuilt one.  Only days that lose or get a row are written."""
    place_merges(spark, path, STAGING_SCHEMA)
    stored = read_staging(spark, path)
    in_range = F.coalesce(date_key(*PARTITION_COLUMNS).between(_key(first), _key(last)), F.lit(False))
    days = touched_days(rebuilt).unionByName(touched_days(stored.where(in_range))).unionByName(matching_days(stored, rebuilt, ["dwid"]))
    days = days.distinct().collect()
    if days:
        kept = rows_of_days(stored.where(~in_range), days).join(rebuilt.select("dwid").distinct(), "dwid", "left_anti")
        replace_days(spark, kept.select(*STAGING_COLUMNS).unionByName(rebuilt), path, days)


def restage(spark: SparkSession, raw: DataFrame, chart: DataFrame, root: str, first: dt.date, last: dt.date,
            rules: Rules = INTENDED) -> None:
    """Rebuild the days from ``first`` to ``last``, both included, in staging and merge them into the fact.

    A product-day whose latest scrape no longer has a price leaves staging; the fact keeps its row.  Should
    this stop after staging is written, the next daily run brings the fact up to date.  Raises
    TablesBusyError if another run is writing the tables below ``root``."""
    paths = TablePaths(root)
    with sole_writer(spark, root) as writer:
        rebuilt = materialize(spark, stage_listings(scrapes_between(raw, first, last), chart, rules), "restaged")
        writer.check()
        load = record_load(spark, paths.fact, _key(first))
        replace_staged_days(spark, rebuilt, paths.staging, first, last)
        merge_into_fact(spark, daily_fact(rebuilt, keys_unique=True), paths.fact)
        finish_load(spark, paths.fact, load)


def restage_days(spark: SparkSession, folder: str, first: dt.date = dt.date(2024, 2, 20), last: dt.date = dt.date(2024, 2, 29)) -> DataFrame:
    """Rebuild ten days in copies of the stored tables; all rows of both afterwards."""
    root = new_work_dir(spark, "restage")
    paths = TablePaths(root)
    write_full(staged(spark, folder), paths.staging)
    write_full(facts(spark, folder), paths.fact)
    restage(spark, raw_scan(spark, folder), size_chart(spark, folder), root, first, last)
    tables = {"staging": read_staging(spark, paths.staging), "fact": read_fact(spark, paths.fact)}
    staging, fact = (table.select(F.lit(model).alias("model"), *STAGING_COLUMNS) for model, table in tables.items())
    return staging.unionByName(fact)
