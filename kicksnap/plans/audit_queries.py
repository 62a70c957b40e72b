"""Reports on the stored tables: staged corrections the fact lacks, and what its extra attributes hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kicksnap.functions.variant import as_object, json_kind, strict_json
from kicksnap.plans.table_queries import facts, staged
from kicksnap.schemas import FACT_COLUMNS

_KEYS = ["id", "dwid"]
_COMPARED = [c for c in FACT_COLUMNS if c not in _KEYS]


def _as_text(df: DataFrame, column: str) -> Column:
    """A value as text that is equal for equal values: JSON without its spacing and key order, and
    one spelling of zero."""
    if column == "extra":
        return F.coalesce(F.to_json(strict_json("extra")), F.col("extra"))
    if dict(df.dtypes)[column] == "double":
        return (F.col(column) + F.lit(0.0)).cast("string")
    return F.col(column).cast("string")


def _values(df: DataFrame, in_fact: bool) -> DataFrame:
    """One row per keyed row and compared column: (id, dwid, column number, value, side)."""
    keyed = df.where(F.col("id").isNotNull() & F.col("dwid").isNotNull())
    return keyed.select(*_KEYS, F.posexplode(F.array(*[_as_text(df, c) for c in _COMPARED])).alias("place", "value"),
                        F.lit(in_fact).alias("in_fact"))


def staging_drift(staging: DataFrame, fact: DataFrame) -> DataFrame:
    """Staged (id, dwid) pairs that the fact lacks (``missing``) or holds with values that no staged
    row of the pair has (``changed``, the columns in fact order).

    Two aggregations and no join: repeats of a pair, however many, shrink to its distinct values
    before they are shuffled."""
    both = _values(staging, False).unionByName(_values(fact, True))
    value = both.groupBy(*_KEYS, "place", "value").agg(F.max("in_fact").alias("in_fact"), F.min("in_fact").alias("only_fact"))
    pairs = value.groupBy(*_KEYS).agg(
        F.max("in_fact").alias("in_fact"), F.min("only_fact").alias("unstaged"),
        F.sort_array(F.collect_set(F.when(F.col("only_fact"), F.col("place")))).alias("places"))
    names = F.array(*[F.lit(c) for c in _COMPARED])
    return pairs.where(~F.col("unstaged") & (~F.col("in_fact") | (F.size("places") > 0))).select(
        *_KEYS, (~F.col("in_fact")).alias("missing"), F.transform("places", lambda i: F.get(names, i)).alias("changed"))


def key_profile(fact: DataFrame) -> DataFrame:
    """Top-level keys of the ``extra`` objects per brand, with the JSON type of their values: in how
    many rows each occurs, and how many rows the brand has in all."""
    found = fact.select("brand", F.explode(as_object(strict_json("extra"))).alias("key", "value"))
    found = found.groupBy("brand", "key", json_kind("value").alias("value_type")).agg(F.count(F.lit(1)).alias("n"))
    brands = fact.groupBy(F.col("brand").alias("of")).agg(F.count(F.lit(1)).alias("brand_rows"))
    return found.join(brands, F.col("brand").eqNullSafe(F.col("of"))).select("brand", "key", "value_type", "n", "brand_rows")


def fact_staging_drift(spark: SparkSession, folder: str) -> DataFrame:
    return staging_drift(staged(spark, folder), facts(spark, folder))


def extra_key_profile(spark: SparkSession, folder: str) -> DataFrame:
    return key_profile(facts(spark, folder))
