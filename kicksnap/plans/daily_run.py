"""The scheduled run: stage new days, merge staging, bring the fact up to date, check both.

Tables live below ``root``: ``stg_product_shoes`` and ``fact_product_shoes``, both Parquet
partitioned by year, month and day.  The fact is always fed from stored staging, never from the
in-memory batch, so a run that stops between the two writes is repaired by the next run.  All days of
a merge become valid at once, and a load that stopped is found by its record and done again.  One run
at a time may write the tables of a ``root``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kicksnap.functions.normalize import date_key
from kicksnap.operators.day_checks import stored_quality_report
from kicksnap.operators.dedup import latest_product_state
from kicksnap.operators.incremental import mark_value, merge_current, merge_upsert, rows_of_days, touched_days
from kicksnap.plans.fact import daily_fact
from kicksnap.plans.staging import late_listings, stage_listings
from kicksnap.rules import INTENDED, Rules
from kicksnap.schemas import STAGING_COLUMNS, STAGING_SCHEMA
from kicksnap.sources.folders import path_exists
from kicksnap.sources.loads import finish_load, start_load
from kicksnap.sources.locks import sole_writer
from kicksnap.sources.merges import place_merges, replace_days, replace_table, was_published
from kicksnap.sources.sinks import append_rows, materialize
from kicksnap.sources.tables import read_fact, read_staging

STAGING_TABLE = "stg_product_shoes"
FACT_TABLE = "fact_product_shoes"


@dataclass(frozen=True)
class TablePaths:
    root: str

    @property
    def staging(self) -> str:
        return f"{self.root.rstrip('/')}/{STAGING_TABLE}"

    @property
    def fact(self) -> str:
        return f"{self.root.rstrip('/')}/{FACT_TABLE}"

    @property
    def checks(self) -> str:
        return f"{self.root.rstrip('/')}/quality_checks"


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a finished write left a table at ``path``."""
    return path_exists(spark, path + "/_SUCCESS")


def stage_new_days(spark: SparkSession, raw: DataFrame, chart: DataFrame, staging_path: str,
                   rules: Rules = INTENDED) -> DataFrame:
    """Stage only days after the stored staging's mark and merge them into it.

    After a load that stopped, its days are staged again.  Keyed by dwid only the day
    partitions that hold or get a row of the batch are rewritten; keyed by (brand, id) the batch is
    first reduced to one row per key and the whole table is rewritten.  Returns the new batch."""
    load = start_load(spark, staging_path, mark_value(read_staging(spark, staging_path)))
    batch = stage_listings(raw, chart, rules, mark=load.mark)
    if rules.staging_key_is_dwid:
        batch = materialize(spark, batch, "staging-batch")
        merge_days(spark, batch, staging_path, read_staging, ["dwid"], after=load.mark)
    else:
        batch = materialize(spark, latest_product_state(batch), "staging-batch")
        merge_current_table(spark, batch, staging_path)
    finish_load(spark, staging_path, load)
    return batch


def merge_current_table(spark: SparkSession, batch: DataFrame, staging_path: str) -> None:
    """Upsert ``batch`` into the stored latest-state table on (brand, id) and rewrite it whole
    (a matched row may move to another day).  Raises if two batch rows match one stored key."""
    place_merges(spark, staging_path, STAGING_SCHEMA)
    stored = read_staging(spark, staging_path)
    replace_days(spark, merge_current(stored, batch), staging_path, touched_days(stored).collect())


def fact_source(staging: DataFrame, fact_mark: int | None, year=None, month=None, day=None,
                keys_unique: bool = False) -> DataFrame:
    """Staging rows an incremental fact run merges: the given day when all three parts are set,
    else the days from the fact's own mark on (every day when ``fact_mark`` is None)."""
    if year is not None and month is not None and day is not None:
        return daily_fact(staging, year, month, day, incremental=True, keys_unique=keys_unique)
    if fact_mark:
        staging = staging.where(date_key("year", "month", "day") >= F.lit(fact_mark))
    return daily_fact(staging, keys_unique=keys_unique)


def matching_days(existing: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Days of the stored rows that ``source`` replaces; reads the key and partition columns only."""
    return touched_days(existing.join(source.select(*keys).distinct(), list(keys), "left_semi"))


def merge_days(spark: SparkSession, source: DataFrame, path: str, read: Callable[[SparkSession, str], DataFrame],
               keys: Sequence[str], after: int | None = None, batch: str = "") -> None:
    """Upsert the stored rows of ``source`` on ``keys``, rewriting only the day partitions that hold
    or get one of them.  A row may move to another day; a partition that loses all rows is emptied.

    With ``after``, stored rows of later days are what an unfinished load left: ``source`` holds
    those days whole and takes their place, rows without a key included.

    A ``batch`` with a name is merged once: if a merge of that name has stopped, it is completed, and rows
    without a key, which match nothing stored, are not added again."""
    place_merges(spark, path, read(spark, path).schema)
    if batch and was_published(spark, path, batch):
        return
    existing = read(spark, path)
    later = F.lit(False) if after is None else F.coalesce(date_key("year", "month", "day") > F.lit(after), F.lit(False))
    touched = touched_days(source).unionByName(matching_days(existing, source, keys))
    if after is not None:
        touched = touched.unionByName(touched_days(existing.where(later)))
    days = touched.distinct().collect()
    if days:
        merged = merge_upsert(rows_of_days(existing.where(~later), days), source, keys, check=False)
        replace_days(spark, merged, path, days, batch)


def merge_into_fact(spark: SparkSession, source: DataFrame, fact_path: str, batch: str = "", stored: bool = False) -> None:
    """Upsert fact rows on (id, dwid); a named ``batch`` only once, however often its merge is started.

    The merge reads ``source`` several times, so it is written first, unless it only picks columns of a
    table that is ``stored`` already."""
    source = source if stored else materialize(spark, source, "fact-source")
    merge_days(spark, source, fact_path, read_fact, ["id", "dwid"], batch=batch)


def bring_fact_up_to_date(spark: SparkSession, staging: DataFrame, fact_path: str,
                          year=None, month=None, day=None, keys_unique: bool = False, all_days: bool = False) -> None:
    """Incremental fact run from stored staging (also the recovery after a failed run).

    Merges the given day, or the days from the fact's latest on.  With ``all_days``, or a date of
    which only some parts are given, it merges all of staging, so corrections to older days arrive."""
    given = [p is not None for p in (year, month, day)]
    if all(given):
        merge_into_fact(spark, fact_source(staging, None, year, month, day, keys_unique), fact_path)
        return
    own_mark = 0 if all_days or any(given) else mark_value(read_fact(spark, fact_path))
    load = start_load(spark, fact_path, own_mark)
    merge_into_fact(spark, fact_source(staging, load.mark, keys_unique=keys_unique), fact_path)
    finish_load(spark, fact_path, load)


def load_late_rows(spark: SparkSession, raw: DataFrame, chart: DataFrame, root: str, rules: Rules = INTENDED) -> DataFrame:
    """Load product-days that arrived after their day was staged into staging and the fact.

    Returns the rows added, with their ``sizes``.  Product-days already staged stay as they are, and
    so does the mark.  The fact comes first: until staging holds a row, the next run finds it again,
    so a run that stops anywhere is completed by another."""
    paths = TablePaths(root)
    with sole_writer(spark, root) as writer:
        place_merges(spark, paths.staging, STAGING_SCHEMA)
        staging = read_staging(spark, paths.staging)
        late = materialize(spark, late_listings(raw, chart, staging, mark_value(staging), rules), "late-rows")
        writer.check()
        merge_into_fact(spark, daily_fact(late, keys_unique=True), paths.fact, stored=True)
        append_rows(late.select(*STAGING_COLUMNS), paths.staging)
    return late


def daily_run(spark: SparkSession, raw: DataFrame, chart: DataFrame, root: str, rules: Rules = INTENDED,
              full_refresh: bool = False, year=None, month=None, day=None, all_days: bool = False) -> DataFrame:
    """Run staging, the fact and the checks; returns the quality report.

    Raises TablesBusyError if another run is writing the tables below ``root``."""
    paths = TablePaths(root)
    with sole_writer(spark, root) as writer:
        first = full_refresh or not table_exists(spark, paths.staging)
        if table_exists(spark, paths.fact):
            # Should this run stop before the fact is written, the next one merges from here on.
            start_load(spark, paths.fact, 0 if first else mark_value(read_fact(spark, paths.fact)))
        if first:
            load = start_load(spark, paths.staging, 0)
            replace_table(spark, stage_listings(raw, chart, rules), paths.staging)
            finish_load(spark, paths.staging, load)
        else:
            stage_new_days(spark, raw, chart, paths.staging, rules)
        writer.check()
        staging = read_staging(spark, paths.staging)
        # Staging written by this job and keyed on dwid holds one row per dwid, so per (id, dwid).
        unique = rules.staging_key_is_dwid and first
        if first or not table_exists(spark, paths.fact):
            load = start_load(spark, paths.fact, 0)
            replace_table(spark, daily_fact(staging, keys_unique=unique), paths.fact)
            finish_load(spark, paths.fact, load)
        else:
            bring_fact_up_to_date(spark, staging, paths.fact, year, month, day, all_days=all_days)
        return stored_quality_report(read_staging(spark, paths.staging), read_fact(spark, paths.fact), paths.checks)
