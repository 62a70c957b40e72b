"""Publish the fact for services that rely on its declared tests.

Rows that break a test go to a quarantine table, with the names of the tests, and stay out of the
published one.  Nothing is repaired, and of several rows with one dwid none is preferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from kicksnap.operators.quality import FACT_NOT_NULL, UNIQUE_COLUMN, check_unique
from kicksnap.plans.table_queries import facts
from kicksnap.schemas import FACT_COLUMNS, FACT_SCHEMA
from kicksnap.session import new_work_dir
from kicksnap.sources.merges import replace_table
from kicksnap.sources.sinks import materialize, write_full
from kicksnap.sources.tables import read_fact

QUARANTINE_SCHEMA = StructType([*FACT_SCHEMA, StructField("broken", ArrayType(StringType()))])


def with_broken_tests(fact: DataFrame) -> DataFrame:
    """The distinct rows of ``fact`` and ``broken``, the tests that each breaks: uniqueness first, then the
    columns that must not be NULL.

    Rows of a repeated dwid are found by a join with the repeated ones, which Spark can split where one
    dwid has very many rows."""
    rows = fact.select(*FACT_COLUMNS).distinct()
    repeated = check_unique(rows, UNIQUE_COLUMN).select(F.col(UNIQUE_COLUMN).alias("repeated"))
    tests = [F.when(F.col("repeated").isNotNull(), F.lit(f"unique {UNIQUE_COLUMN}"))]
    tests += [F.when(F.col(c).isNull(), F.lit(f"not_null {c}")) for c in FACT_NOT_NULL]
    joined = rows.join(repeated, rows[UNIQUE_COLUMN] == repeated["repeated"], "left")
    return joined.select(*FACT_COLUMNS, F.array_compact(F.array(*tests)).alias("broken"))


def publish(spark: SparkSession, fact: DataFrame, published: str, quarantine: str) -> None:
    """Write the rows that pass every test to ``published``, and the others with ``broken`` to ``quarantine``.

    Readers of ``published`` (by ``read_fact``) see the rows of the last time until the new ones are
    complete."""
    checked = materialize(spark, with_broken_tests(fact), "checked-fact")
    write_full(checked.where(F.size("broken") > 0), quarantine)
    replace_table(spark, checked.where(F.size("broken") == 0).select(*FACT_COLUMNS), published)


def publish_checked_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Both tables as they were written, the published rows with an empty ``broken``."""
    root = new_work_dir(spark, "publish")
    published, quarantine = f"{root}/fact", f"{root}/quarantine"
    publish(spark, facts(spark, folder), published, quarantine)
    passed = read_fact(spark, published).withColumn("broken", F.array().cast("array<string>"))
    return passed.unionByName(spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine).select(*FACT_COLUMNS, "broken"))


_NULL_TESTS = ", ".join(f"CASE WHEN {c} IS NULL THEN 'not_null {c}' END" for c in FACT_NOT_NULL)
BROKEN_TESTS_SQL = f"""
WITH d AS (SELECT DISTINCT {", ".join(FACT_COLUMNS)} FROM fact_history)
SELECT *, list_filter([CASE WHEN dwid IS NOT NULL AND count(*) OVER (PARTITION BY dwid) > 1 THEN 'unique dwid' END, {_NULL_TESTS}],
                      lambda t: t IS NOT NULL) AS broken
FROM d"""
