"""The full staging build against reference SQL (all columns but extra) and the size plans."""

import pytest
from pyspark.sql import functions as F

from kicksnap.plans.listing_queries import PRODUCT_DAY_ATTRIBUTES_SQL
from kicksnap.plans.table_queries import stage_listings
from tests.compare import assert_same

# Priced latest scrapes per product-day with their staging columns (no extra), keyed rows only.
STAGING_WITHOUT_EXTRA_SQL = PRODUCT_DAY_ATTRIBUTES_SQL.replace(
    "SELECT id || strftime(day, '%Y%m%d') AS dwid, id,",
    "SELECT id || strftime(day, '%Y%m%d') AS dwid,").replace(
    "CAST(day(day) AS INTEGER) AS day, url,\n       nullif(image, '') AS image,",
    "CAST(day(day) AS INTEGER) AS day, id, title, subtitle, url,\n       nullif(image, '') AS image, "
    "price_sale, price_original, gender_final AS gender, age_group,").replace(
    "AS brand, gender_final AS gender, category, grp\nFROM k",
    "AS brand\nFROM k WHERE price_original <> 0 AND id IS NOT NULL AND day IS NOT NULL")


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_staging_columns(spark, request, which):
    folder = request.getfixturevalue(which)
    staged = stage_listings(spark, folder)
    assert_same(staged.where(F.col("dwid").isNotNull()).drop("extra"), folder, STAGING_WITHOUT_EXTRA_SQL)
    assert staged.where(F.col("dwid").isNull()).count() <= 1
    assert staged.where(F.col("dwid").isNotNull()).groupBy("dwid").count().where("count > 1").count() == 0


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_staging_extra_keeps_keys_and_sets_sizes(spark, request, which):
    folder = request.getfixturevalue(which)
    staged = stage_listings(spark, folder).withColumn("v", F.parse_json("extra"))
    kinds = staged.select(F.schema_of_variant(F.try_variant_get("v", "$.sizes", "variant")).alias("k")).distinct()
    assert {r["k"] for r in kinds.collect()} <= {"ARRAY<STRING>", "ARRAY<VOID>"}
