"""Size operators over DataFrames: chart preparation, entry explosion, label conversion,
collection per product-day and attachment back to the product rows.

Two plans compute the same sizes.  ``attach_sizes_inline`` joins each listing to its size
group's chart (three rows) and converts every entry inside the row: no explode and no extra
shuffle.  Staging uses it.  ``attach_sizes_exploded`` explodes entries, joins the chart, regroups
per product-day and joins back; the per-label reports use its pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kicksnap.functions import sizes as S
from kicksnap.functions.variant import size_entries, size_label
from kicksnap.operators.dedup import preferred_chart_rows
from kicksnap.rules import INTENDED, Rules
from kicksnap.sources.sinks import materialize


def chart_rows(chart: DataFrame) -> DataFrame:
    """Preferred chart rows with exact-decimal copies of uk, eu and cm for comparisons."""
    return preferred_chart_rows(chart).withColumns({
        "uk_d": F.col("uk").try_cast(S.COMPARE_TYPE),
        "eu_d": F.col("eu").try_cast(S.COMPARE_TYPE),
        "cm_d": F.col("cm").try_cast(S.COMPARE_TYPE),
    })


def chart_by_group(chart: DataFrame, rules: Rules = INTENDED) -> DataFrame:
    """(grp, chart): the preferred rows of each group, with their US ``size`` as text, as one array per group."""
    rows = chart_rows(chart).withColumn("size", S.chart_us_size("us", rules))
    return rows.groupBy("grp").agg(
        F.collect_list(F.struct("us", "size", "cm", "uk_d", "eu_d", "cm_d")).alias("chart")
    )


def with_chart_lookup(df: DataFrame, chart: DataFrame, rules: Rules = INTENDED, out: str = "lookup") -> DataFrame:
    """Attach the ``chart_lookup`` of each row's size group (NULL when the group has no rows).

    It is made once per group, before the join; Spark picks the join by the chart's size."""
    groups = chart_by_group(chart, rules).select(F.col("grp").alias("__chart_grp"), S.chart_lookup("chart", rules).alias(out))
    return df.join(groups, df["grp"] == groups["__chart_grp"], "left").drop("__chart_grp")


def explode_sizes(df: DataFrame, extra: str = "extra_v", keep=("id", "loaded_at")) -> DataFrame:
    """One row per size entry (``pos`` 0-based, ``entry`` variant); rows without entries drop out."""
    return df.select(*keep, F.posexplode(size_entries(extra)).alias("pos", "entry"))


def size_rows(products: DataFrame) -> DataFrame:
    """(dwid, id, brand_norm, grp, pos, label) for every size entry of every product-day."""
    exploded = explode_sizes(products, keep=("dwid", "id", "brand_norm", "grp"))
    return exploded.withColumn("label", size_label("entry")).drop("entry")


def convert_triples(triples: DataFrame, chart: DataFrame, rules: Rules = INTENDED) -> DataFrame:
    """For distinct (label, brand, grp) rows: ``us_sizes`` array<string> (empty when none)."""
    analysed = S.analyse_labels(with_chart_lookup(triples, chart, rules), "label", "brand", rules)
    return analysed.withColumn("us_sizes", S.convert_analysed("a", "lookup", rules)).drop("lookup", "a")


def collect_sizes(rows: DataFrame, size_col: str = "us_size") -> DataFrame:
    """Distinct US size strings per (dwid, id), NULLs dropped, sorted numerically.

    Partial aggregation (``collect_set`` map-side) runs before the shuffle."""
    kept = rows.where(F.col(size_col).isNotNull() & F.col("dwid").isNotNull() & F.col("id").isNotNull())
    agg = kept.groupBy("dwid", "id").agg(F.collect_set(size_col).alias("sizes"))
    sizes = S.sort_sizes("sizes")
    return agg.select("dwid", "id", sizes.alias("sizes"), F.array_join(sizes, ",").alias("sizes_text"))


def attach_sizes(products: DataFrame, size_sets: DataFrame) -> DataFrame:
    """Left join the collected sizes on (dwid, id); products without any get []."""
    joined = products.join(size_sets.select("dwid", "id", "sizes"), ["dwid", "id"], "left")
    return joined.withColumn("sizes", F.coalesce("sizes", F.array().cast("array<string>")))


def attach_sizes_inline(products: DataFrame, chart: DataFrame, rules: Rules = INTENDED) -> DataFrame:
    """Add ``sizes`` by converting each product row's entries against its group's chart in place."""
    with_chart = with_chart_lookup(products, chart, rules)
    sizes = S.listing_sizes(size_entries("extra_v"), F.col("brand_norm"), F.col("lookup"), rules)
    # Sizes are attached by (dwid, id); a row missing either key never receives any.
    unkeyed = F.col("dwid").isNull() | F.col("id").isNull()
    sizes = F.when(unkeyed, F.array().cast("array<string>")).otherwise(sizes)
    return with_chart.withColumn("sizes", sizes).drop("lookup")


def attach_sizes_exploded(products: DataFrame, chart: DataFrame, rules: Rules = INTENDED,
                          reuse_products: bool = True) -> DataFrame:
    """Add ``sizes`` by exploding entries, converting, regrouping per (dwid, id) and joining back.

    The products feed both the explode and the final join.  With ``reuse_products`` (the default)
    they are written once below the shared work folder and read back, so the plan that made them
    (for staging, a scan and a shuffle of all scrapes) runs once instead of once per branch."""
    if reuse_products:
        products = materialize(products.sparkSession, products, "size-products")
    rows = size_rows(products).where(F.col("label").isNotNull())
    triples = rows.select("label", F.col("brand_norm").alias("brand"), "grp").distinct()
    converted = convert_triples(triples, chart, rules)
    joined = rows.join(converted, (rows["label"] == converted["label"])
                       & rows["brand_norm"].eqNullSafe(converted["brand"])
                       & (rows["grp"] == converted["grp"]), "inner")
    flat = joined.select(rows["dwid"], rows["id"], F.explode("us_sizes").alias("us_size"))
    return attach_sizes(products, collect_sizes(flat))
