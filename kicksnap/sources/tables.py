"""Readers for the landing table, the size chart and the stored staging and fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kicksnap.schemas import (
    CHART_SCHEMA,
    EXPORT_CALLS_SCHEMA,
    FACT_COLUMNS,
    FACT_SCHEMA,
    RAW_COLUMNS,
    RAW_SCHEMA,
    STAGING_COLUMNS,
    STAGING_SCHEMA,
)
from kicksnap.sources.merges import stored_rows

RAW_VIEW = "raw_product_shoes"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, path: str, schema, fmt: str = "parquet") -> DataFrame:
    reader = spark.read.schema(schema)
    if fmt == "csv":
        return reader.option("header", "true").csv(path)
    return reader.format(fmt).load(path)


def ingest_raw_scrapes(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The landing table read under its declared schema, every row and column untouched."""
    return _read(spark, path, RAW_SCHEMA, fmt).select(*RAW_COLUMNS)


def raw_scan(spark: SparkSession, path: str, fmt: str = "parquet", view: str = RAW_VIEW) -> DataFrame:
    """Expose the landing table under a stable view name; staging reads only through it."""
    ingest_raw_scrapes(spark, path, fmt).createOrReplaceTempView(view)
    return spark.table(view)


def load_size_chart(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The chart with a lower-cased group, US label as text and numeric uk, eu and cm."""
    return chart_rows(_read(spark, path, CHART_SCHEMA, fmt))


def chart_rows(chart: DataFrame) -> DataFrame:
    """``load_size_chart`` for a chart that is already read."""
    return chart.select(
        F.lower("grp").alias("grp"),
        F.col("us").cast("string").alias("us"),
        F.col("uk").cast("double").alias("uk"),
        F.col("eu").cast("double").alias("eu"),
        F.col("mondo_cm").cast("double").alias("cm"),
    )


def read_staging(spark: SparkSession, path: str) -> DataFrame:
    """A stored staging table in staging column order (partition columns moved back)."""
    return stored_rows(spark, path, STAGING_SCHEMA).select(*STAGING_COLUMNS)


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    """A stored fact table in fact column order (partition columns moved back)."""
    return stored_rows(spark, path, FACT_SCHEMA).select(*FACT_COLUMNS)


def read_export_calls(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(EXPORT_CALLS_SCHEMA).parquet(path)
