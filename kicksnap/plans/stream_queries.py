"""Named streaming queries: the landing table read as a stream of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kicksnap.plans.size_queries import chart
from kicksnap.session import new_work_dir
from kicksnap.streaming.latest import run_latest_scrapes
from kicksnap.streaming.staging import run_stream_staging


def scrape_table(folder: str) -> str:
    """The landing table as a pattern, as a stream reads a plain path only if it is a folder, and the
    table may be one file or a folder of files."""
    return f"{folder.rstrip('/')}/{{shoe_scrapes.parquet}}"


def stream_latest_scrapes(spark: SparkSession, folder: str) -> DataFrame:
    """Latest scrape per trimmed id and day, maintained by a streaming aggregation."""
    work = new_work_dir(spark, "stream_latest")
    return run_latest_scrapes(spark, scrape_table(folder), f"{work}/out", f"{work}/checkpoint", file_glob="*")


def stream_stage_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Staging kept current from the scrape stream."""
    work = new_work_dir(spark, "stream_staging")
    return run_stream_staging(spark, scrape_table(folder), chart(spark, folder), f"{work}/out", f"{work}/checkpoint",
                              file_glob="*")
