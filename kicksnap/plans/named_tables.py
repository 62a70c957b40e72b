"""Build the listing tables as named relations of the session's catalog, for SQL users and other jobs.

``raw.raw_product_shoes`` is a view of the landing files; ``staging.shoe_size_map``,
``staging.stg_product_shoes`` and ``marts.fact_product_shoes`` are tables.  Every build writes a new
folder and then points the table's name at it, so readers see the old table until the new one is
complete.  Older folders stay until someone removes them.  If a name already belongs to a view or to a
table of other columns, that relation is kept under a new name.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kicksnap.plans.fact import daily_fact
from kicksnap.plans.staging import stage_listings
from kicksnap.schemas import CHART_SCHEMA, PARTITION_COLUMNS, RAW_SCHEMA
from kicksnap.session import new_work_dir
from kicksnap.sources.sinks import write_clustered
from kicksnap.sources.tables import chart_rows, table_path

RAW = "raw.raw_product_shoes"
CHART = "staging.shoe_size_map"
STAGING = "staging.stg_product_shoes"
FACT = "marts.fact_product_shoes"


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _same_columns(one: StructType, other: StructType) -> bool:
    return [(f.name, f.dataType) for f in one] == [(f.name, f.dataType) for f in other]


def set_aside(spark: SparkSession, name: str) -> None:
    """Free ``name``: the relation that has it is called ``<name>_replaced_<12 characters>`` from now on."""
    kind = "VIEW" if spark.catalog.getTable(name).tableType == "VIEW" else "TABLE"
    spark.sql(f"ALTER {kind} {name} RENAME TO {name}_replaced_{uuid.uuid4().hex[:12]}")


def replace_table(spark: SparkSession, name: str, df: DataFrame, root: str, cluster_by=()) -> DataFrame:
    """Write ``df`` to a new folder below ``root``, let ``name`` mean that folder, and read it by name."""
    path = f"{root}/{name}/{uuid.uuid4().hex[:12]}"
    write_clustered(df, path, cluster_by)
    known = spark.catalog.tableExists(name)
    if known and (spark.catalog.getTable(name).tableType != "EXTERNAL" or not _same_columns(spark.table(name).schema, df.schema)):
        set_aside(spark, name)
        known = False
    if known:
        spark.sql(f"ALTER TABLE {name} SET LOCATION {_quoted(path)}")
    else:
        spark.catalog.createTable(name, path=path, source="parquet", schema=df.schema)
    return spark.table(name)


def build_tables(spark: SparkSession, scrapes_path: str, chart_path: str, root: str) -> DataFrame:
    """Build all four relations, with table files below ``root``; one row per relation with its row count."""
    for schema in ("raw", "staging", "marts"):
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {_quoted(f'{root}/{schema}')}")
    columns = ", ".join(f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in RAW_SCHEMA)
    if spark.catalog.tableExists(RAW) and spark.catalog.getTable(RAW).tableType != "VIEW":
        set_aside(spark, RAW)
    spark.sql(f"CREATE OR REPLACE VIEW {RAW} AS SELECT {columns} FROM parquet.`{scrapes_path}`")
    chart = replace_table(spark, CHART, spark.read.schema(CHART_SCHEMA).parquet(chart_path), root)
    staging = replace_table(spark, STAGING, stage_listings(spark.table(RAW), chart_rows(chart)), root, PARTITION_COLUMNS)
    replace_table(spark, FACT, daily_fact(staging, keys_unique=True), root, PARTITION_COLUMNS)
    return reduce(DataFrame.unionByName, (_described(spark, name) for name in (RAW, CHART, STAGING, FACT)))


def _described(spark: SparkSession, name: str) -> DataFrame:
    schema, table = name.split(".")
    kind = "view" if spark.catalog.getTable(name).tableType == "VIEW" else "table"
    return spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(schema).alias("schema_name"), F.lit(table).alias("table_name"), F.lit(kind).alias("kind"), "row_count")


def build_named_tables(spark: SparkSession, folder: str) -> DataFrame:
    return build_tables(spark, table_path(folder, "shoe_scrapes"), table_path(folder, "size_chart"),
                        new_work_dir(spark, "named"))
