"""Named queries over a few made-up scrapes, against results worked out by hand."""

import json

import pytest

from kicksnap.operators.quality import null_rows
from kicksnap.plans import listing_queries, price_queries, size_queries, table_queries
from kicksnap.session import new_work_dir
from tests.rows import chart_df, scrape, scrapes_df


@pytest.fixture(scope="module")
def folder(spark):
    path = new_work_dir(spark, "test-hand")
    extras = {"us": '{"sizes":["US 9"],"color":"red"}', "uk": '{"variants":[{"label":"UK 8.5"},{"size":"UK 99"}]}', "eu": '{"sizes":["42.5","EU 43",""]}',
              "none": '{"a":1} x', "number": "12 cm", "list": "[1]", "null": "null", "empty": ""}
    rows = [scrape(name, "2024-01-01 10:00:00", extra=extra) for name, extra in extras.items()]
    scrapes_df(spark, rows).write.parquet(f"{path}/shoe_scrapes.parquet")
    chart_df(spark).withColumnRenamed("cm", "mondo_cm").write.parquet(f"{path}/size_chart.parquet")
    return path


def test_parsed_means_strict_json(spark, folder):
    got = {r["extra"]: (r["parsed"], r["kind"]) for r in listing_queries.parse_extra(spark, folder).collect()}
    assert got == {'{"sizes":["US 9"],"color":"red"}': (True, "object"), '{"variants":[{"label":"UK 8.5"},{"size":"UK 99"}]}': (True, "object"),
                   '{"sizes":["42.5","EU 43",""]}': (True, "object"), '{"a":1} x': (False, "object"), "12 cm": (False, "object"),
                   "[1]": (True, "array"), "null": (True, "null"), "": (False, "object")}


def test_staged_extra_holds_us_sizes(spark, folder):
    got = {r["id"]: json.loads(r["extra"]) for r in table_queries.stage_listings(spark, folder).collect()}
    none = {"sizes": []}
    assert got == {"us": {"sizes": ["9"], "color": "red"}, "uk": {"variants": [{"label": "UK 8.5"}, {"size": "UK 99"}], "sizes": ["9"]},
                   "eu": {"sizes": ["9", "9.5"]}, "none": none, "number": none, "list": none, "null": none, "empty": none}


def test_rule_presets_differ_where_units_and_decimals_count(spark, folder):
    """As written, ``US 9`` is a bare 9 that matches UK 9.0, whose US 9.5 is read without decimals, and a
    number taken for an EU size by its range is never looked up."""
    got = {r["id"]: (r["sizes_intended"], r["sizes_as_written"]) for r in size_queries.rules_diff(spark, folder).collect()}
    assert got == {"us": ("9", "10"), "uk": ("9", "10"), "eu": ("9,9.5", "")}


def test_price_history(spark):
    path = new_work_dir(spark, "test-prices")
    rows = [scrape("A", "2024-01-01 10:00:00", price=100.0), scrape("A", "2024-01-01 12:00:00", price=90.0), scrape("A", "2024-01-03 10:00:00", price=80.5),
            scrape("A", "2024-01-04 10:00:00", price=0.0), scrape("B", "2024-01-03 10:00:00", price=5.0), scrape("A", "2024-01-09 10:00:00", price=81.0)]
    scrapes_df(spark, rows).write.parquet(f"{path}/shoe_scrapes.parquet")
    got = price_queries.price_history(spark, path).selectExpr("id", "day(day)", "price_sale", "discount_pct", "day(prev_day)", "price_change").collect()
    assert sorted(map(tuple, got)) == [("A", 1, 90.0, 0.0, None, None), ("A", 3, 80.5, 0.0, 1, -9.5), ("A", 9, 81.0, 0.0, 3, 0.5), ("B", 3, 5.0, 0.0, None, None)]


def test_null_rows(spark):
    rows = spark.createDataFrame([(1, None), (2, "x"), (3, None)], "n int, title string")
    assert sorted(r["n"] for r in null_rows(rows, "title").collect()) == [1, 3]
