"""kicksnap: daily product-and-price snapshots of scraped footwear listings, built on Spark.

The library turns a landing table of raw scrapes into a staging table (one row per product-day,
normalised brand, gender and JSON attributes, sizes converted to US) and a daily fact table
partitioned by year, month and day, merges new days incrementally, runs data-quality checks and
exports single days.  Every step is a DataFrame transformation, so Catalyst plans the work.
"""

from kicksnap.rules import AS_WRITTEN, INTENDED, Rules

__all__ = ["AS_WRITTEN", "INTENDED", "Rules"]
