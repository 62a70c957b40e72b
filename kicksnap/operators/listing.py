"""Listing-level DataFrame operators: cleaning, dates, price filter, day slice and fact projection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kicksnap.functions import normalize as N
from kicksnap.functions.variant import parse_extra
from kicksnap.schemas import FACT_COLUMNS


def clean_listing(df: DataFrame) -> DataFrame:
    """Trim the id, turn an empty image into NULL, keep raw gender, brand and extra as ``*_raw``."""
    return df.select(
        N.trim_id("id").alias("id"), "title", "subtitle", "url",
        N.empty_to_null("image").alias("image"), "price_sale", "price_original",
        F.col("gender").alias("gender_raw"), "age_group", F.col("brand").alias("brand_raw"),
        F.col("extra").alias("extra_raw"), "loaded_at",
    )


def date_parts(df: DataFrame, ts: str = "loaded_at") -> DataFrame:
    """Add ymd text, int year, month, day and date_key from a zone-less timestamp."""
    d = N.snapshot_day(ts)
    return df.withColumns({
        "ymd": N.ymd_text(ts),
        "year": F.year(d),
        "month": F.month(d),
        "day": F.dayofmonth(d),
    }).withColumn("date_key", N.date_key("year", "month", "day"))


def filter_priced(df: DataFrame) -> DataFrame:
    """Keep rows whose list price is set and not zero; negatives stay, sale price is ignored."""
    return df.where(F.col("price_original") != 0)


def slice_day(df: DataFrame, year=None, month=None, day=None, incremental: bool = True) -> DataFrame:
    """One day, but only on an incremental run with all three parts given; else every row."""
    if not incremental or year is None or month is None or day is None:
        return df
    return df.where((F.col("year") == int(year)) & (F.col("month") == int(month)) & (F.col("day") == int(day)))


def project_fact(df: DataFrame) -> DataFrame:
    """The fifteen fact columns in published order."""
    return df.select(*FACT_COLUMNS)


def with_attributes(latest: DataFrame) -> DataFrame:
    """Per latest scrape (output of ``latest_per_day``): snapshot key, date parts, cleaned image,
    resolved brand, parsed gender, category, size group, final gender and parsed extra."""
    return (
        latest
        .withColumn("gender_arr", N.parse_gender("gender"))
        .withColumns({
            "dwid": N.snapshot_key("id", F.date_format("day", "yyyyMMdd")),
            "year": F.year("day"),
            "month": F.month("day"),
            "day_of_month": F.dayofmonth("day"),
            "image": N.empty_to_null("image"),
            "brand_norm": N.resolve_brand("url", "brand"),
            "gender_norm": N.collapse_gender("gender_arr"),
            "extra_v": parse_extra("extra"),
        })
        .withColumn("category", N.shoe_category("age_group", "gender_norm"))
        .withColumns({
            "grp": N.size_group("gender_norm", "category"),
            "gender_final": N.fill_gender("gender_norm", "category"),
        })
    )
