"""Size availability: which US sizes a product offered on each fact day, and which sizes came
back into stock or sold out since the same id's previous fact day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kicksnap.functions.sizes import sort_sizes
from kicksnap.functions.variant import parse_extra
from kicksnap.plans.table_queries import facts


def stored_sizes(extra="extra") -> Column:
    """The ``sizes`` array written into a stored row's extra text, NULL elements dropped; NULL when
    the text is not JSON or carries no array of sizes."""
    arr = F.try_variant_get(parse_extra(extra), "$.sizes", "array<string>")
    return F.filter(arr, lambda s: s.isNotNull())


def fact_day(year="year", month="month", day="day") -> Column:
    """The calendar date of the date parts; NULL when a part is missing or out of range."""
    text = F.format_string("%04d-%02d-%02d", F.col(year), F.col(month), F.col(day))
    return F.try_to_date(text, "yyyy-MM-dd")


def sizes_per_product_day(fact: DataFrame) -> DataFrame:
    """(id, day, sizes): the distinct sizes of all fact rows of each product-day, sorted.

    Repeated rows of one product-day (an earlier merge may leave several) pool their sizes.
    Product-days whose rows carry no readable sizes list are left out, so a broken row never
    reads as every size selling out.  The groupBy collects map-side, before the shuffle."""
    rows = fact.select("id", fact_day().alias("day"), stored_sizes().alias("sizes"))
    rows = rows.where(F.col("id").isNotNull() & F.col("day").isNotNull() & F.col("sizes").isNotNull())
    pooled = rows.groupBy("id", "day").agg(F.flatten(F.collect_set("sizes")).alias("sizes"))
    return pooled.select("id", "day", sort_sizes("sizes").alias("sizes"))


def size_changes(per_day: DataFrame) -> DataFrame:
    """Sizes added and removed against the same id's previous product-day (NULL on its first).

    The window runs per id over product-days, at most one row per calendar day, so even the most
    scraped product is a small partition."""
    w = Window.partitionBy("id").orderBy("day")
    prev_sizes = F.lag("sizes").over(w)
    first = prev_sizes.isNull()
    return per_day.select(
        "id", "day", "sizes", F.size("sizes").alias("n_sizes"), F.lag("day").over(w).alias("prev_day"),
        F.when(~first, F.array_except("sizes", prev_sizes)).alias("sizes_added"),
        F.when(~first, F.array_except(prev_sizes, "sizes")).alias("sizes_removed"),
    )


def size_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Per product-day of the stored fact: its US sizes, how many, the same id's previous fact
    day, and the sizes that appeared and disappeared since then."""
    return size_changes(sizes_per_product_day(facts(spark, folder)))


SIZE_AVAILABILITY_SQL = """WITH rows AS (
  SELECT id,
    CAST(try_strptime(printf('%04d-%02d-%02d', year, month, day), '%Y-%m-%d') AS DATE) AS day,
    CASE WHEN json_valid(extra) THEN try_cast(json_extract(extra, '$.sizes') AS VARCHAR[]) END AS sizes
  FROM fact_history
  WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
),
kept AS (
  SELECT id, day, sizes FROM rows WHERE id IS NOT NULL AND day IS NOT NULL AND sizes IS NOT NULL
),
days AS (SELECT DISTINCT id, day FROM kept),
flat AS (SELECT DISTINCT id, day, unnest(sizes) AS s FROM kept),
per_day AS (
  SELECT d.id, d.day,
    coalesce(list(f.s ORDER BY try_cast(f.s AS DOUBLE) NULLS LAST, f.s) FILTER (WHERE f.s IS NOT NULL),
             []::VARCHAR[]) AS sizes
  FROM days d LEFT JOIN flat f ON f.id = d.id AND f.day = d.day
  GROUP BY d.id, d.day
),
w AS (
  SELECT id, day, sizes,
    lag(day) OVER (PARTITION BY id ORDER BY day) AS prev_day,
    lag(sizes) OVER (PARTITION BY id ORDER BY day) AS prev_sizes
  FROM per_day
)
SELECT id, day, sizes, len(sizes) AS n_sizes, prev_day,
  CASE WHEN prev_sizes IS NOT NULL THEN list_filter(sizes, lambda x: NOT list_contains(prev_sizes, x)) END
    AS sizes_added,
  CASE WHEN prev_sizes IS NOT NULL THEN list_filter(prev_sizes, lambda x: NOT list_contains(sizes, x)) END
    AS sizes_removed
FROM w"""
