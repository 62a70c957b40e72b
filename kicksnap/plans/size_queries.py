"""Named queries for size conversion: per-label lookups, unconverted labels, rule comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kicksnap.functions import sizes as S
from kicksnap.functions.variant import size_entries
from kicksnap.operators.listing import filter_priced
from kicksnap.operators.sizes import attach_sizes_exploded, convert_triples, with_chart_lookup
from kicksnap.plans.listing_queries import scrape_entries, scrapes
from kicksnap.plans.staging import product_days
from kicksnap.rules import AS_WRITTEN, INTENDED, Rules
from kicksnap.sources import tables as T


def chart(spark: SparkSession, folder: str) -> DataFrame:
    return T.load_size_chart(spark, T.table_path(folder, "size_chart"))


def load_size_chart(spark: SparkSession, folder: str) -> DataFrame:
    return chart(spark, folder)


def preferred_chart_rows(spark: SparkSession, folder: str) -> DataFrame:
    from kicksnap.operators.dedup import preferred_chart_rows as preferred

    return preferred(chart(spark, folder)).select("grp", "us", "uk", "eu", "cm")


def label_triples(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (label, brand, grp) of all size entries."""
    return scrape_entries(spark, folder).select("label", "brand", "grp").distinct()


def _converted(spark: SparkSession, folder: str, rules: Rules) -> DataFrame:
    return convert_triples(label_triples(spark, folder), chart(spark, folder), rules)


def convert_size_labels(spark: SparkSession, folder: str) -> DataFrame:
    conv = _converted(spark, folder, INTENDED)
    return conv.select("label", "brand", "grp", F.explode_outer("us_sizes").alias("us_size"))


def convert_size_labels_as_written(spark: SparkSession, folder: str) -> DataFrame:
    conv = _converted(spark, folder, AS_WRITTEN)
    return conv.select("label", "brand", "grp", F.explode_outer("us_sizes").alias("us_size"))


def _matches(spark: SparkSession, folder: str, systems, rules: Rules = INTENDED) -> DataFrame:
    """The chart rows ``m`` that each distinct label of ``systems`` matches; ``m`` is NULL when there is none.

    Labels of other systems give no matches to explode.  As a filter, Spark would move that choice ahead
    of the distinct labels and analyse the label of every size entry for it."""
    triples = S.analyse_labels(label_triples(spark, folder), "label", "brand", rules)
    with_chart = with_chart_lookup(triples, chart(spark, folder), rules)
    matches = S.chart_matches("a", "lookup", rules)
    found = F.when(F.size(matches) > 0, matches).otherwise(F.array(F.lit(None)))
    return with_chart.select("label", "brand", "grp", F.explode(F.when(F.col("a.system").isin(*systems), found)).alias("m"))


def convert_exact(spark: SparkSession, folder: str) -> DataFrame:
    return _matches(spark, folder, ["UK", "EU"]).select("label", "brand", "grp", F.col("m.us").alias("us_from_map"))


def convert_tolerance(spark: SparkSession, folder: str) -> DataFrame:
    return _matches(spark, folder, ["CM"]).select("label", "brand", "grp", F.col("m.us").alias("us_from_map"))


def convert_bare_number(spark: SparkSession, folder: str) -> DataFrame:
    return _matches(spark, folder, ["NUM"]).select("label", "brand", "grp", F.col("m.us").alias("us_from_map"),
                                                   F.col("m.matched_as").alias("matched_as"))


def unconverted_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Labels (per brand and group) that convert to no US size, with their entry counts.

    Entries are counted per triple first (partial aggregation), then each triple is converted in
    place against its group's broadcast chart, so no join back is needed."""
    counted = scrape_entries(spark, folder).groupBy("label", "brand", "grp").agg(F.count(F.lit(1)).alias("entries"))
    conv = convert_triples(counted, chart(spark, folder), INTENDED)
    return conv.where(F.size("us_sizes") == 0).select("label", "brand", "grp", "entries")


def _priced_days(spark: SparkSession, folder: str) -> DataFrame:
    return filter_priced(product_days(scrapes(spark, folder)))


def attach_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Priced product-days with their converted US sizes (exploded plan: explode, convert,
    regroup on (dwid, id), join back); products with none get an empty list."""
    days = _priced_days(spark, folder)
    with_sizes = attach_sizes_exploded(days, chart(spark, folder), INTENDED)
    return with_sizes.select("dwid", "id", F.col("brand_norm").alias("brand"), "grp",
                             "sizes", F.array_join("sizes", ",").alias("sizes_text"))


def rules_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Priced product-days whose US size lists differ between the intended and as-written rules.

    Both lists are computed in the same pass over each row."""
    days, sizes = _priced_days(spark, folder), chart(spark, folder)
    for name, rules in (("lookup", INTENDED), ("lookup_as_written", AS_WRITTEN)):
        days = with_chart_lookup(days, sizes, rules, name)
    entries = size_entries("extra_v")
    both = days.withColumns({
        "intended": S.listing_sizes(entries, F.col("brand_norm"), F.col("lookup"), INTENDED),
        "as_written": S.listing_sizes(entries, F.col("brand_norm"), F.col("lookup_as_written"), AS_WRITTEN),
    })
    differ = both.where(~F.col("intended").eqNullSafe(F.col("as_written")))
    return differ.select("dwid", "id", F.col("brand_norm").alias("brand"), "grp",
                         F.array_join("intended", ",").alias("sizes_intended"),
                         F.array_join("as_written", ",").alias("sizes_as_written"))


# Reference SQL (DuckDB) over the tables registered as views under their own names --------------

CHART_SQL = "SELECT lower(grp) AS grp, us, uk, eu, mondo_cm AS cm FROM size_chart"

_PREFERRED_CTE = f"""
chart AS ({CHART_SQL}),
preferred AS (
  SELECT * FROM chart
  QUALIFY row_number() OVER (PARTITION BY grp, uk, eu, cm
    ORDER BY coalesce(upper(us) LIKE '%Y' OR upper(us) LIKE '%C', FALSE) ASC, us ASC NULLS LAST) = 1
)"""

PREFERRED_CHART_ROWS_SQL = f"WITH {_PREFERRED_CTE} SELECT grp, us, uk, eu, cm FROM preferred"


def _dec(x: str) -> str:
    return f"CAST({x} AS DECIMAL(18,6))"


_RENDER_US = r"regexp_replace(CAST(TRY_CAST(nullif(regexp_extract({0}, '([0-9]+(\.[0-9])?)', 1), '') " \
             r"AS DECIMAL(38,1)) AS VARCHAR), '\.0$', '')"


def _conversion_sql() -> str:
    """Distinct (label, brand, grp) of all entries, their operands and chart matches (``matches``).

    UK, EU and CM compare their operand; a bare number keeps the matches of the first of EU, UK
    and CM that matches any row of the group."""
    from kicksnap.plans.listing_queries import _entries_with

    return _entries_with("SELECT DISTINCT label, brand, grp FROM z") + f""",
{_PREFERRED_CTE},
ops AS (
  SELECT sy.*,
    CASE WHEN system = 'UK' THEN num END AS uk_num,
    CASE WHEN system = 'EU' THEN num END AS eu_num,
    CASE WHEN system = 'CM' THEN num END AS cm_num
  FROM sy
),
pairs_chart AS (
  SELECT o.label, o.brand, o.grp, o.system, c.us,
    {_dec("c.uk")} = {_dec("o.uk_num")} AS uk_hit,
    {_dec("c.eu")} = {_dec("o.eu_num")} AS eu_hit,
    abs({_dec("c.cm")} - {_dec("o.cm_num")}) <= 0.1 AS cm_hit,
    {_dec("c.eu")} = {_dec("o.num")} AS num_eu,
    {_dec("c.uk")} = {_dec("o.num")} AS num_uk,
    abs({_dec("c.cm")} - {_dec("o.num")}) <= 0.1 AS num_cm
  FROM ops o JOIN preferred c ON c.grp = o.grp
),
bare_best AS (
  SELECT label, brand, grp,
    CASE WHEN bool_or(num_eu) THEN 1 WHEN bool_or(num_uk) THEN 2 WHEN bool_or(num_cm) THEN 3 END AS best
  FROM pairs_chart WHERE system = 'NUM' GROUP BY label, brand, grp
),
matches AS (
  SELECT label, brand, grp, us, system AS matched_as FROM pairs_chart
  WHERE (system = 'UK' AND uk_hit) OR (system = 'EU' AND eu_hit) OR (system = 'CM' AND cm_hit)
  UNION ALL
  SELECT p.label, p.brand, p.grp, p.us, CASE b.best WHEN 1 THEN 'EU' WHEN 2 THEN 'UK' ELSE 'CM' END
  FROM pairs_chart p JOIN bare_best b
    ON b.label IS NOT DISTINCT FROM p.label AND b.brand IS NOT DISTINCT FROM p.brand AND b.grp = p.grp
  WHERE p.system = 'NUM' AND ((b.best = 1 AND p.num_eu) OR (b.best = 2 AND p.num_uk) OR (b.best = 3 AND p.num_cm))
)"""


def _matched(systems: str, with_tag: bool) -> str:
    tag = ", m.matched_as" if with_tag else ""
    return _conversion_sql() + f"""
SELECT o.label, o.brand, o.grp, m.us AS us_from_map{tag}
FROM ops o LEFT JOIN matches m
  ON m.label IS NOT DISTINCT FROM o.label AND m.brand IS NOT DISTINCT FROM o.brand AND m.grp = o.grp
WHERE o.system IN ({systems})"""


EXACT_CHART_MATCHES_SQL = _matched("'UK', 'EU'", False)
CENTIMETRE_BAND_MATCHES_SQL = _matched("'CM'", False)
BARE_NUMBER_MATCHES_SQL = _matched("'NUM'", True)

_US_OF_LABEL = r"regexp_replace(CAST(CASE WHEN o.kids_num IS NULL THEN o.num " \
               r"ELSE CAST(o.kids_num AS DECIMAL(38,1)) END AS VARCHAR), '\.0$', '')"

_CONVERTED = f"""SELECT o.label, o.brand, o.grp,
  CASE WHEN o.system = 'US' THEN {_US_OF_LABEL} ELSE {_RENDER_US.format("m.us")} END AS us_size
FROM ops o LEFT JOIN matches m
  ON o.system <> 'US' AND m.label IS NOT DISTINCT FROM o.label AND m.brand IS NOT DISTINCT FROM o.brand
     AND m.grp = o.grp"""

CONVERTED_SIZE_LABELS_SQL = _conversion_sql() + "\n" + _CONVERTED

UNCONVERTED_SIZE_LABELS_SQL = _conversion_sql() + f""",
conv AS ({_CONVERTED}),
dead AS (SELECT label, brand, grp FROM conv GROUP BY label, brand, grp HAVING count(us_size) = 0),
counted AS (SELECT label, brand, grp, count(*) AS entries FROM z GROUP BY label, brand, grp)
SELECT d.label, d.brand, d.grp, c.entries
FROM dead d JOIN counted c
  ON c.label IS NOT DISTINCT FROM d.label AND c.brand IS NOT DISTINCT FROM d.brand AND c.grp = d.grp"""
