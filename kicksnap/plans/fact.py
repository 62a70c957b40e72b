"""The daily fact: one row per (id, dwid) of staging, in published column order, partitioned by day."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kicksnap.operators.dedup import dedup_fact
from kicksnap.operators.listing import project_fact, slice_day


def daily_fact(staging: DataFrame, year=None, month=None, day=None, incremental: bool = False,
               keys_unique: bool = False) -> DataFrame:
    """Fact rows built from staging: the day slice (incremental runs with a full date only),
    one row per (id, dwid), the fifteen fact columns.

    ``keys_unique`` says the staging table already holds one row per dwid (as staging keyed on
    dwid does), which makes the (id, dwid) dedup, and its shuffle, unnecessary."""
    sliced = slice_day(staging, year, month, day, incremental)
    return project_fact(sliced if keys_unique else dedup_fact(sliced))
