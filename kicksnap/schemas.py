"""Fixed schemas of the landing table, the size chart, staging and the daily fact."""

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

RAW_COLUMNS = [
    "id", "title", "subtitle", "url", "image", "price_sale", "price_original",
    "gender", "age_group", "brand", "extra", "loaded_at",
]

RAW_SCHEMA = StructType([
    StructField("id", StringType()),
    StructField("title", StringType()),
    StructField("subtitle", StringType()),
    StructField("url", StringType()),
    StructField("image", StringType()),
    StructField("price_sale", DoubleType()),
    StructField("price_original", DoubleType()),
    StructField("gender", StringType()),
    StructField("age_group", StringType()),
    StructField("brand", StringType()),
    StructField("extra", StringType()),
    StructField("loaded_at", TimestampNTZType()),
])

CHART_SCHEMA = StructType([
    StructField("grp", StringType()),
    StructField("us", StringType()),
    StructField("uk", DoubleType()),
    StructField("eu", DoubleType()),
    StructField("mondo_cm", DoubleType()),
])

STAGING_COLUMNS = [
    "dwid", "year", "month", "day", "id", "title", "subtitle", "url", "image",
    "price_sale", "price_original", "gender", "age_group", "brand", "extra",
]

FACT_COLUMNS = [
    "brand", "dwid", "year", "month", "day", "id", "title", "subtitle", "url", "image",
    "price_sale", "price_original", "gender", "age_group", "extra",
]

_TABLE_TYPES = {
    "dwid": StringType(), "year": IntegerType(), "month": IntegerType(), "day": IntegerType(),
    "id": StringType(), "title": StringType(), "subtitle": StringType(), "url": StringType(),
    "image": StringType(), "price_sale": DoubleType(), "price_original": DoubleType(),
    "gender": StringType(), "age_group": StringType(), "brand": StringType(), "extra": StringType(),
}

STAGING_SCHEMA = StructType([StructField(c, _TABLE_TYPES[c]) for c in STAGING_COLUMNS])
FACT_SCHEMA = StructType([StructField(c, _TABLE_TYPES[c]) for c in FACT_COLUMNS])

EXPORT_CALLS_SCHEMA = StructType([
    StructField("call_id", LongType()),
    StructField("run_ts", TimestampNTZType()),
    StructField("export", BooleanType()),
    StructField("year", StringType()),
    StructField("month", StringType()),
    StructField("day", StringType()),
])

PARTITION_COLUMNS = ["year", "month", "day"]
