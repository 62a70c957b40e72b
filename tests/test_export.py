"""Export requests: date resolution, skipped calls and dated folders (all rows are made up)."""

import datetime as dt

from kicksnap.operators.export import day_rows, resolve_exports
from kicksnap.plans.table_queries import export_requests
from kicksnap.schemas import EXPORT_CALLS_SCHEMA, FACT_SCHEMA
from kicksnap.session import new_work_dir

RUN = dt.datetime(2024, 1, 9, 7, 0, 0)


def test_resolution(spark):
    calls = spark.createDataFrame([
        (1, RUN, None, None, None, None),
        (2, RUN, True, None, "3", None),
        (3, RUN, True, "24", "12", "x"),
        (4, RUN, False, "2024", "1", "1"),
    ], EXPORT_CALLS_SCHEMA)
    got = {r["call_id"]: (r["exported"], r["y"], r["m"], r["d"]) for r in resolve_exports(calls).collect()}
    assert got == {1: (False, None, None, None), 2: (True, "2024", "03", "09"),
                   3: (True, "0024", "12", "00"), 4: (False, None, None, None)}


def test_only_exported_days_are_written(spark):
    fact = spark.createDataFrame([("nike", "A20240309", 2024, 3, 9, "A", "t", "s", "u", None, 1.0, 1.0,
                                   "men", "adult", "{}")], FACT_SCHEMA)
    calls = spark.createDataFrame([(1, RUN, None, None, None, None), (2, RUN, True, None, "3", None)],
                                  EXPORT_CALLS_SCHEMA)
    dest = new_work_dir(spark, "test-export")
    written = export_requests(spark, resolve_exports(calls), fact, dest)
    assert written == [f"{dest}/2024/03/09"]
    assert spark.read.parquet(written[0]).count() == 1
    assert day_rows(fact, "2024", "03", "10").count() == 0


def test_export_day_parameters(spark):
    from kicksnap.operators.export import export_day, resolve_parts

    assert resolve_parts(RUN, month="3") == ("2024", "03", "09")
    assert resolve_parts(RUN, year="24", day="x") == ("0024", "01", "00")
    fact = spark.createDataFrame([("nike", "A20240109", 2024, 1, 9, "A", "t", "s", "u", None, 1.0, 1.0,
                                   "men", "adult", "{}")], FACT_SCHEMA)
    dest = new_work_dir(spark, "test-export-day")
    assert export_day(fact, dest, RUN) is None
    path = export_day(fact, dest, RUN, export=True)
    assert path == f"{dest}/2024/01/09" and spark.read.parquet(path).count() == 1


def test_chart_from_csv(spark):
    from kicksnap.sources.tables import load_size_chart

    folder = new_work_dir(spark, "test-chart")
    spark.createDataFrame([("MEN", "9.0", 8.5, 42.5, None), ("kids", "3.5Y", 3.0, 34.9, 22.0)],
                          "grp string, us string, uk double, eu double, mondo_cm double") \
        .coalesce(1).write.option("header", "true").csv(folder)
    rows = {(r["grp"], r["us"], r["cm"]) for r in load_size_chart(spark, folder, fmt="csv").collect()}
    assert rows == {("men", "9.0", None), ("kids", "3.5Y", 22.0)}
