"""Builders for small made-up scrape rows used by the tests."""

import datetime as dt

from kicksnap.schemas import CHART_SCHEMA, RAW_SCHEMA


def scrape(id_="A1", ts="2024-01-01 10:00:00", url="https://www.nike.example/p/a", price=100.0,
           brand="Nike", gender="Men", age="adult", extra='{"sizes":["US 9"]}', title="Shoe"):
    return (id_, title, "Men's Shoes", url, "https://img.example/a.jpg", price, price, gender, age, brand, extra,
            None if ts is None else dt.datetime.fromisoformat(ts))


def scrapes_df(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)


def chart_df(spark):
    rows = [("men", "9.0", 8.5, 42.5, None), ("men", "9.5", 9.0, 43.0, None), ("women", "7.0", 5.0, 38.0, None)]
    return spark.createDataFrame(rows, CHART_SCHEMA).withColumnRenamed("mondo_cm", "cm")
