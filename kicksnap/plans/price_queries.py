"""Price history: what each product cost on each day, and how that changed from its previous day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kicksnap.operators.listing import filter_priced
from kicksnap.plans.listing_queries import BRAND_CASE_SQL, _LATEST_CTE, scrapes
from kicksnap.plans.staging import product_days


def price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per priced product-day: brand, sale and list price, discount, and the change from the same
    id's previous priced day.

    The window runs per id over product-days (at most one row per calendar day), so even the
    most scraped product is a small partition."""
    days = filter_priced(product_days(scrapes(spark, folder)))
    w = Window.partitionBy("id").orderBy("day")
    prev_day = F.lag("day").over(w)
    prev_price = F.lag("price_sale").over(w)
    discount = F.when(F.col("price_original") > 0,
                      F.round((F.lit(1.0) - F.col("price_sale") / F.col("price_original")) * 100, 2))
    return days.where(F.col("id").isNotNull() & F.col("day").isNotNull()).select(
        "id", "day", F.col("brand_norm").alias("brand"), "price_sale", "price_original",
        discount.alias("discount_pct"), prev_day.alias("prev_day"), prev_price.alias("prev_price_sale"),
        F.round(F.col("price_sale") - prev_price, 2).alias("price_change"),
    )


PRICE_HISTORY_SQL = f"""WITH {_LATEST_CTE},
d AS (SELECT * FROM latest WHERE price_original <> 0 AND id IS NOT NULL AND day IS NOT NULL)
SELECT id, day, {BRAND_CASE_SQL} AS brand, price_sale, price_original,
  CASE WHEN price_original > 0 THEN round((1.0 - price_sale / price_original) * 100, 2) END AS discount_pct,
  lag(day) OVER (PARTITION BY id ORDER BY day) AS prev_day,
  lag(price_sale) OVER (PARTITION BY id ORDER BY day) AS prev_price_sale,
  round(price_sale - lag(price_sale) OVER (PARTITION BY id ORDER BY day), 2) AS price_change
FROM d"""
