"""Malformed JSON, marks that are no dates, and fact rows that move to another day."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kicksnap.functions.normalize import parse_gender
from kicksnap.functions.variant import parse_extra
from kicksnap.plans.daily_run import bring_fact_up_to_date, merge_into_fact
from kicksnap.plans.staging import mark_to_start
from kicksnap.schemas import PARTITION_COLUMNS
from kicksnap.session import new_work_dir
from kicksnap.sources.sinks import write_full
from kicksnap.sources.tables import read_fact


def test_text_after_a_json_value_makes_it_malformed(spark):
    texts = ['{"a":1}', ' {"a":1} ', '{"a":1} x', "12 cm", "12", '{"a":1}{"a":2}', '{"a":1},2', '{"a":1}]', "[1", "null", None, ""]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "n int, extra string")
    got = [r[0] for r in rows.orderBy("n").select(F.to_json(parse_extra("extra"))).collect()]
    assert got == ['{"a":1}', '{"a":1}', "{}", "{}", "12", "{}", "{}", "{}", "{}", "null", "{}", "{}"]


def test_gender_list_must_be_json_throughout(spark):
    rows = spark.createDataFrame([('["men"] x',), ('["men","women"]',), ("men",)], "gender string")
    assert [r[0] for r in rows.select(parse_gender("gender")).collect()] == [['["men"] x'], ["men", "women"], ["men"]]


@pytest.mark.parametrize("mark, start", [
    (20240228, (2024, 2, 29)), (20240230, (2024, 3, 1)), (20241231, (2025, 1, 1)), (20241350, (2025, 1, 1)), (20240015, (2024, 1, 1)), (20240500, (2024, 5, 1))])
def test_first_day_above_a_mark(mark, start):
    assert mark_to_start(mark) == dt.datetime(*start)


def fact_rows(spark, fact, rows):
    """Rows (dwid, title, year, month, day) of one product in the fact's columns."""
    made = spark.createDataFrame(rows, "dwid string, title string, year int, month int, day int").withColumn("id", F.lit("A"))
    return made.select(*(F.col(f.name) if f.name in made.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in fact.fields))


def stored_fact(spark, odd, rows):
    schema = spark.read.parquet(f"{odd}/fact_history.parquet").schema
    path = new_work_dir(spark, "test-fact")
    write_full(fact_rows(spark, schema, rows), path, PARTITION_COLUMNS)
    return schema, path


def test_replaced_fact_rows_leave_their_old_partition(spark, odd):
    schema, path = stored_fact(spark, odd, [
        ("A20240214", "old", None, None, None), ("A20240215", "old", 2023, 1, 1), ("A20240216", "stays", 2023, 1, 1), ("A20240217", "stays", 2024, 2, 17)])
    merge_into_fact(spark, fact_rows(spark, schema, [("A20240214", "new", 2024, 2, 14), ("A20240215", "new", 2024, 2, 15)]), path)
    got = sorted((r.dwid, r.title, r.year) for r in read_fact(spark, path).collect())
    assert got == [("A20240214", "new", 2024), ("A20240215", "new", 2024), ("A20240216", "stays", 2023), ("A20240217", "stays", 2024)]


@pytest.mark.parametrize("options, title", [({}, "old"), ({"all_days": True}, "new"), ({"year": 2024}, "new")])
def test_corrections_to_older_days(spark, odd, options, title):
    schema, path = stored_fact(spark, odd, [("A20240101", "old", 2024, 1, 1), ("A20240201", "same", 2024, 2, 1)])
    staging = fact_rows(spark, schema, [("A20240101", "new", 2024, 1, 1), ("A20240201", "same", 2024, 2, 1)])
    bring_fact_up_to_date(spark, staging, path, **options)
    assert {r.dwid: r.title for r in read_fact(spark, path).collect()} == {"A20240101": title, "A20240201": "same"}
