"""Top-1-per-group operators.

All of them are ``row_number() = 1`` over a window, which Spark plans as a partial
``WindowGroupLimit`` before the shuffle and a final one after it: each map task already keeps
one row per key, so a hot product shrinks to one row per task before it crosses the network.
Ties are broken by every remaining column, so the survivor does not depend on input order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, VariantType

from kicksnap.functions.normalize import snapshot_day, trim_id
from kicksnap.schemas import FACT_COLUMNS, RAW_COLUMNS

_RN = "__rn"


def _orderable(dtype) -> bool:
    return not isinstance(dtype, (VariantType, MapType)) and "variant" not in dtype.simpleString() \
        and "map<" not in dtype.simpleString()


def _tiebreak(df: DataFrame, used: Sequence[str]) -> list[Column]:
    rest = [f.name for f in df.schema.fields if f.name not in used and _orderable(f.dataType)]
    return [F.col(c).asc_nulls_first() for c in rest]


def keep_first(df: DataFrame, keys: Sequence, order: Sequence[Column], tiebreak: bool = True,
               used: Sequence[str] = ()) -> DataFrame:
    """One row per key: the first by ``order``, then by all other columns for repeatability.

    NULL keys form their own group (window partitioning treats NULL as a value)."""
    full = list(order) + (_tiebreak(df, used) if tiebreak else [])
    w = Window.partitionBy(*keys).orderBy(*full)
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


def latest_per_day(raw: DataFrame) -> DataFrame:
    """Latest scrape per trimmed id and calendar day; a NULL url, else the greatest, wins a tie.

    Output: trimmed ``id``, ``day`` (date), and the kept scrape's other columns."""
    df = raw.select(trim_id("id").alias("id"), snapshot_day("loaded_at").alias("day"),
                    *[c for c in RAW_COLUMNS if c != "id"])
    return keep_first(df, ["id", "day"], latest_scrape_order(df), tiebreak=False)


def latest_scrape_order(df: DataFrame) -> list[Column]:
    """Latest loaded_at, then a NULL url, then the greatest url, then the greatest other values.

    This is the order of ``max(struct(loaded_at, url IS NULL, url, ...))``, so the streaming
    version, which keeps that maximum as its state, picks the same row."""
    rest = [c for c in df.columns if c not in ("id", "day", "loaded_at", "url")]
    return ([F.col("loaded_at").desc_nulls_last(), F.col("url").isNull().desc(), F.col("url").desc_nulls_last()]
            + [F.col(c).desc_nulls_last() for c in rest])


def latest_scrape_struct() -> Column:
    """``struct(loaded_at, url IS NULL, url, <other columns>)`` over raw scrape columns: its
    maximum is the row ``latest_scrape_order`` puts first (a NULL field sorts lowest)."""
    others = [c for c in RAW_COLUMNS if c not in ("id", "loaded_at", "url")]
    return F.struct(F.col("loaded_at"), F.col("url").isNull().alias("url_null"), F.col("url"),
                    *[F.col(c) for c in others])


def latest_per_day_with_counts(raw: DataFrame) -> DataFrame:
    """``latest_per_day`` plus ``scrapes``, the number of scrapes of each product-day.

    One grouped pass: the latest row is the maximum of ``latest_scrape_struct`` and the count
    comes with it, both combined map-side before the shuffle."""
    keyed = raw.select(trim_id("id").alias("id"), snapshot_day("loaded_at").alias("day"),
                       latest_scrape_struct().alias("s"))
    agg = keyed.groupBy("id", "day").agg(F.max("s").alias("s"), F.count(F.lit(1)).alias("scrapes"))
    return agg.select("id", "day", *[F.col(f"s.{c}").alias(c) for c in RAW_COLUMNS if c != "id"], "scrapes")


def preferred_chart_rows(chart: DataFrame) -> DataFrame:
    """One chart row per (grp, uk, eu, cm), preferring a US label without a Y or C suffix."""
    suffixed = F.upper(F.col("us")).endswith("Y") | F.upper(F.col("us")).endswith("C")
    order = [F.coalesce(suffixed, F.lit(False)).asc(), F.col("us").asc_nulls_last()]
    return keep_first(chart, ["grp", "uk", "eu", "cm"], order, used=["grp", "uk", "eu", "cm", "us"])


def date_rank_desc() -> list[Column]:
    """Newest (year, month, day) first, a NULL part ranking above any value."""
    return [F.col("year").desc_nulls_first(), F.col("month").desc_nulls_first(), F.col("day").desc_nulls_first()]


def dedup_staging(df: DataFrame) -> DataFrame:
    """One staging row per dwid, newest date parts first; NULL dwid rows collapse into one."""
    return keep_first(df, ["dwid"], date_rank_desc(), used=["dwid", "year", "month", "day"])


def dedup_fact(df: DataFrame) -> DataFrame:
    """One fact row per (id, dwid), taken whole; the survivor is fixed by ordering on all columns."""
    return keep_first(df.select(*FACT_COLUMNS), ["id", "dwid"], [], used=["id", "dwid"])


def latest_product_state(df: DataFrame) -> DataFrame:
    """Latest staged row per (brand, id), newest date parts first."""
    return keep_first(df, ["brand", "id"], date_rank_desc(), used=["brand", "id", "year", "month", "day"])
