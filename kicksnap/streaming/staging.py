"""Staging kept current from a stream of scrapes.

The streaming state is the latest scrape per product-day (see ``latest``).  Each micro-batch's
changed product-days are normalised and their sizes converted in ``foreachBatch`` (the same row
operators as the batch build, with the chart broadcast), and written with a ``priced`` flag.
A product-day whose newest scrape lost its price drops out when read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kicksnap.operators.listing import with_attributes
from kicksnap.operators.sizes import attach_sizes_inline
from kicksnap.plans.staging import collapse_unkeyed, to_staging_columns
from kicksnap.rules import INTENDED, Rules
from kicksnap.schemas import STAGING_COLUMNS
from kicksnap.streaming.latest import (compact_batches, latest_state, read_latest_batches, read_scrape_stream,
                                      start_batches)

KEY_COLUMNS = ["key_id", "key_day", "priced"]


def staging_updates(latest: DataFrame, chart: DataFrame, rules: Rules = INTENDED) -> DataFrame:
    """Staging rows of updated latest scrapes, with their key and a ``priced`` flag."""
    converted = attach_sizes_inline(with_attributes(latest), chart, rules).withColumns({
        "key_id": F.col("id"),
        "key_day": F.col("day"),
        "priced": F.coalesce(F.col("price_original") != 0, F.lit(False)),
    })
    return to_staging_columns(converted, keep=KEY_COLUMNS)


def run_stream_staging(spark: SparkSession, folder: str, chart: DataFrame, out: str, checkpoint: str,
                       rules: Rules = INTENDED, file_glob: str = "*.parquet",
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every available scrape file, then return the current staging rows."""
    stream = read_scrape_stream(spark, folder, file_glob, max_files_per_trigger)
    query = start_batches(latest_state(stream), out, checkpoint,
                          transform=lambda b: staging_updates(b, chart, rules))
    query.awaitTermination()
    return current_staging(spark, out)


def current_staging(spark: SparkSession, out: str) -> DataFrame:
    """Per product-day the newest written row, priced rows only, NULL keys collapsed.

    The snapshot key is NULL exactly when the id or the day is, and those are the window's keys,
    so the split filters reach the scan of the written batches on both sides."""
    rows = read_latest_batches(spark, out, keys=("key_id", "key_day"))
    has_key = F.col("key_id").isNotNull() & F.col("key_day").isNotNull()
    keyed = rows.where(has_key & F.col("priced")).drop(*KEY_COLUMNS)
    unkeyed = collapse_unkeyed(rows.where(~has_key & F.col("priced")).drop(*KEY_COLUMNS))
    return keyed.unionByName(unkeyed).select(*STAGING_COLUMNS)


def compact_staging(spark: SparkSession, out: str) -> int | None:
    """Fold the finished staging batches into one snapshot (see ``latest.compact_batches``)."""
    return compact_batches(spark, out, keys=("key_id", "key_day"))
