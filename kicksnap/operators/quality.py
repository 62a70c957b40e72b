"""Data-quality checks: not-NULL and unique, counted in one pass per table.

Each table is scanned once: every not-NULL count is a ``count_if`` in a single aggregate (partial
aggregation on every task), and the unique check is one grouped count on the key column.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Columns declared NOT NULL per model, and the column declared unique.
STAGING_NOT_NULL = ("dwid", "year", "month", "day", "id", "title", "url", "price_sale", "price_original", "gender")
FACT_NOT_NULL = ("dwid", "year", "month", "day", "id", "title", "url", "price_sale", "price_original", "brand")
UNIQUE_COLUMN = "dwid"


def null_rows(df: DataFrame, column: str) -> DataFrame:
    """The failing rows of a not-NULL check."""
    return df.where(F.col(column).isNull())


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, failures, passed): NULL counts of all columns from one aggregate."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    long = counts.unpivot([], list(columns), "column_name", "failures")
    return long.select("column_name", F.col("failures").cast("bigint").alias("failures"),
                       (F.col("failures") == 0).alias("passed"))


def check_unique(df: DataFrame, column: str = UNIQUE_COLUMN) -> DataFrame:
    """(value, n): non-NULL values held by two or more rows."""
    grouped = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    return grouped.where(F.col("n") > 1)


def _unique_row(model: str, df: DataFrame, column: str) -> DataFrame:
    dups = check_unique(df, column).agg(F.count(F.lit(1)).alias("failures"))
    return dups.select(F.lit(model).alias("model"), F.lit(column).alias("column_name"),
                       F.lit("unique").alias("test"), F.col("failures").cast("bigint").alias("failures"))


def _not_null_rows(model: str, df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return check_not_null(df, columns).select(F.lit(model).alias("model"), "column_name",
                                              F.lit("not_null").alias("test"), "failures")


def quality_report(staging: DataFrame, fact: DataFrame) -> DataFrame:
    """All 22 declared tests: (model, column_name, test, failures, passed).  Reports, never raises."""
    parts = [
        _unique_row("staging", staging, UNIQUE_COLUMN),
        _not_null_rows("staging", staging, STAGING_NOT_NULL),
        _unique_row("fact", fact, UNIQUE_COLUMN),
        _not_null_rows("fact", fact, FACT_NOT_NULL),
    ]
    report = reduce(DataFrame.unionByName, parts)
    return report.withColumn("passed", F.col("failures") == 0)
