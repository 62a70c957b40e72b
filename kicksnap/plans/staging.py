"""The staging build: latest scrape per product-day, normalised, sizes converted, priced only.

Plan shape: one scan (day filter pushed into it on incremental runs), one shuffle for the
latest-per-day window (map-side top-1 first), a broadcast join with the three-row chart-per-group
table, then row-local work.  Rows without a snapshot key are collapsed separately, so no second
shuffle of the whole table is needed.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kicksnap.functions.normalize import snapshot_key_parts
from kicksnap.functions.variant import set_sizes
from kicksnap.operators.dedup import date_rank_desc, keep_first, latest_per_day
from kicksnap.operators.listing import filter_priced, with_attributes
from kicksnap.operators.sizes import attach_sizes_inline
from kicksnap.rules import INTENDED, Rules
from kicksnap.schemas import STAGING_COLUMNS


def mark_to_start(mark: int) -> dt.datetime | None:
    """Midnight of the first real day whose yyyymmdd lies above ``mark``; None for 0.

    A stored mark need not be a date (20240230), as date parts are stored as they came."""
    if not mark:
        return None
    year, month, day = mark // 10000, mark // 100 % 100, mark % 100
    if year < 1:
        return dt.datetime(1, 1, 1)
    if 1 <= month <= 12 and year <= 9999 and day < calendar.monthrange(year, month)[1]:
        return dt.datetime(year, month, day + 1)
    year, month = (year + 1, 1) if month >= 12 else (year, month + 1)
    return dt.datetime(year, month, 1) if year <= 9999 else dt.datetime.max


def only_new_days(raw: DataFrame, mark: int | None) -> DataFrame:
    """Scrapes of days strictly after ``mark``; NULL timestamps drop.  ``None`` means a first run.

    Expressed on ``loaded_at`` itself so the predicate reaches the Parquet scan."""
    if mark is None:
        return raw
    start = mark_to_start(mark)
    if start is None:
        return raw.where(F.col("loaded_at").isNotNull())
    return raw.where(F.col("loaded_at") >= F.lit(start.isoformat(sep=" ")).cast("timestamp_ntz"))


def product_days(raw: DataFrame, staging: DataFrame | None = None) -> DataFrame:
    """Latest scrape per product-day with all derived attributes (no price filter).

    Product-days that ``staging`` holds drop out before anything is derived.  They are matched by id and
    day, by which the latest scrapes are already partitioned, so only staging's keys are shuffled."""
    latest = latest_per_day(raw)
    if staging is not None:
        latest = latest.join(staging.select(*snapshot_key_parts("dwid")).distinct(), ["id", "day"], "left_anti")
    return with_attributes(latest)


def collapse_unkeyed(df: DataFrame) -> DataFrame:
    """One row of rows that all lack a snapshot key: the newest date parts first."""
    return keep_first(df, ["dwid"], date_rank_desc(), used=["dwid", "year", "month", "day"])


def has_key_parts(raw: DataFrame) -> Column:
    """True for scrapes whose snapshot key will be set: the key is NULL exactly when the id or
    the scrape time is.  Both tests are on raw columns, so Parquet evaluates them at the scan."""
    return raw["id"].isNotNull() & raw["loaded_at"].isNotNull()


def to_staging_columns(df: DataFrame, keep=()) -> DataFrame:
    """The staging columns in order (extra as JSON text with sizes set), after any ``keep``."""
    return df.select(
        *keep,
        "dwid", "year", "month", F.col("day_of_month").alias("day"), "id", "title", "subtitle", "url",
        "image", "price_sale", "price_original", F.col("gender_final").alias("gender"), "age_group",
        F.col("brand_norm").alias("brand"), set_sizes("extra_v", "sizes").alias("extra"),
    )


def stage_listings(raw: DataFrame, chart: DataFrame, rules: Rules = INTENDED, mark: int | None = None) -> DataFrame:
    """The staging rows of every product-day after ``mark`` (all history when ``mark`` is None).

    Scrapes with and without key parts never share a product-day, so they are split at the scan:
    keyed product-days are unique after the latest-per-day step, and the few unkeyed ones are
    collapsed to one.  The unkeyed side's scan carries ``id IS NULL OR loaded_at IS NULL``, which
    Parquet answers from null counts, skipping row groups and pages without NULLs instead of
    reading the table a second time."""
    new = only_new_days(raw, mark)
    keyed = filter_priced(product_days(new.where(has_key_parts(new))))
    unkeyed = collapse_unkeyed(filter_priced(product_days(new.where(~has_key_parts(new)))))
    return to_staging_columns(attach_sizes_inline(keyed.unionByName(unkeyed), chart, rules))


def late_listings(raw: DataFrame, chart: DataFrame, staging: DataFrame, mark: int, rules: Rules = INTENDED) -> DataFrame:
    """Staging rows, and their ``sizes``, of priced product-days up to ``mark`` that ``staging`` lacks."""
    end = mark_to_start(mark)
    old = raw.where(F.lit(False) if end is None else F.col("loaded_at") < F.lit(end.isoformat(sep=" ")).cast("timestamp_ntz"))
    missing = filter_priced(product_days(old.where(has_key_parts(old)), staging))
    rows = to_staging_columns(attach_sizes_inline(missing, chart, rules), keep=["sizes"])
    return rows.select(*STAGING_COLUMNS, "sizes")
