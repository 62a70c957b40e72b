"""What the brands list: products that come and go from day to day, and ids that several brands share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kicksnap.functions.normalize import resolve_brand, snapshot_day, trim_id
from kicksnap.operators.dedup import latest_scrape_struct
from kicksnap.plans.listing_queries import BRAND_CASE_SQL, _LATEST_CTE, scrapes
from kicksnap.plans.table_queries import facts


def listing_changes(fact: DataFrame) -> DataFrame:
    """Per brand and day: products listed, new, back again, and gone since the brand's previous day.

    One shuffle of the fact's distinct products gives each product its days, at most one entry a calendar
    day.  Each of them is then counted by the day on which the product was last seen, so that what follows
    works on counts per brand and pair of days and no brand is ever in one task."""
    day = F.struct("year", "month", "day")
    dated = fact.where("id is not null and year is not null and month is not null and day is not null")
    products = dated.groupBy("brand", "id").agg(F.sort_array(F.collect_set(day)).alias("days"))
    seen = products.select("brand", F.posexplode("days").alias("i", "on"), "days")
    seen = seen.select("brand", "on", F.when(F.col("i") > 0, F.get("days", F.col("i") - 1)).alias("last_seen"))
    counts = seen.groupBy("brand", "on", "last_seen").agg(F.count(F.lit(1)).alias("n"))
    per_day = counts.groupBy("brand", "on").agg(
        F.sum("n").alias("listed"), F.sum(F.when(F.col("last_seen").isNull(), F.col("n")).otherwise(0)).alias("added"),
        F.collect_list(F.struct("last_seen", "n")).alias("by_last_seen"))
    by_day = Window.partitionBy("brand").orderBy("on")
    per_day = per_day.withColumns({"previous": F.lag("on").over(by_day), "before": F.lag("listed", 1, 0).over(by_day)})
    stayed = F.coalesce(F.get(F.filter("by_last_seen", lambda s: s["last_seen"] == F.col("previous")), 0)["n"], F.lit(0))
    return per_day.withColumn("stayed", stayed).select(
        "brand", "on.year", "on.month", "on.day", "listed", "added",
        (F.col("listed") - F.col("added") - F.col("stayed")).alias("returned"), (F.col("before") - F.col("stayed")).alias("gone"))


def shared_ids(raw: DataFrame) -> DataFrame:
    """Ids scraped under two or more brands on one day, one row per brand, with its number of scrapes.

    Staging keeps one listing per id and day; ``kept`` tells whether it is this brand's.  Scrapes shrink to
    one row per id, day and brand before they are shuffled."""
    keyed = raw.where("id is not null and loaded_at is not null").select(
        trim_id("id").alias("id"), snapshot_day("loaded_at").alias("day"), resolve_brand("url", "brand").alias("brand"),
        latest_scrape_struct().alias("latest"))
    brands = keyed.groupBy("id", "day", "brand").agg(F.count(F.lit(1)).alias("scrapes"), F.max("latest").alias("latest"))
    of_day = Window.partitionBy("id", "day")
    brands = brands.withColumns({"brands": F.count("brand").over(of_day), "kept": F.col("latest") == F.max("latest").over(of_day)})
    return brands.where("brands > 1 and brand is not null").select("id", "day", "brand", "scrapes", "kept")


def assortment_changes(spark: SparkSession, folder: str) -> DataFrame:
    return listing_changes(facts(spark, folder))


def ids_shared_by_brands(spark: SparkSession, folder: str) -> DataFrame:
    return shared_ids(scrapes(spark, folder))


LISTING_CHANGES_SQL = """
WITH p AS (
  SELECT DISTINCT brand, id, year, month, day FROM fact_history
  WHERE id IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
),
d AS (
  SELECT *, row_number() OVER (PARTITION BY brand ORDER BY year, month, day) AS n
  FROM (SELECT DISTINCT brand, year, month, day FROM p)
),
seen AS (
  SELECT p.brand, p.id, d.n FROM p JOIN d
    ON p.brand IS NOT DISTINCT FROM d.brand AND p.year = d.year AND p.month = d.month AND p.day = d.day
),
runs AS (
  SELECT *, lag(n) OVER (PARTITION BY brand, id ORDER BY n) AS before, lead(n) OVER (PARTITION BY brand, id ORDER BY n) AS after
  FROM seen
),
lost AS (SELECT brand, n + 1 AS n, count(*) AS gone FROM runs WHERE after IS DISTINCT FROM n + 1 GROUP BY ALL)
SELECT d.brand, d.year, d.month, d.day, count(*) AS listed, count(*) FILTER (before IS NULL) AS added,
       count(*) FILTER (before < r.n - 1) AS returned, coalesce(any_value(l.gone), 0) AS gone
FROM runs r JOIN d ON r.brand IS NOT DISTINCT FROM d.brand AND r.n = d.n
LEFT JOIN lost l ON l.brand IS NOT DISTINCT FROM d.brand AND l.n = d.n
GROUP BY d.brand, d.year, d.month, d.day"""

SHARED_IDS_SQL = f"""
WITH {_LATEST_CTE},
s AS (
  SELECT trim(id, ' ') AS id, CAST(loaded_at AS DATE) AS day, {BRAND_CASE_SQL} AS brand
  FROM shoe_scrapes WHERE id IS NOT NULL AND loaded_at IS NOT NULL
),
n AS (SELECT id, day, brand, count(*) AS scrapes FROM s WHERE brand IS NOT NULL GROUP BY ALL),
k AS (SELECT id, day, {BRAND_CASE_SQL} AS kept_brand FROM latest)
SELECT n.id, n.day, n.brand, n.scrapes, coalesce(n.brand = k.kept_brand, FALSE) AS kept
FROM n JOIN k ON n.id = k.id AND n.day = k.day
QUALIFY count(*) OVER (PARTITION BY n.id, n.day) > 1"""
