"""Loads that stop half-way, late rows, named tables and the reports on stored tables (rows are made up)."""

import os
from collections import Counter, defaultdict

import pytest

from kicksnap.operators.incremental import mark_value
from kicksnap.plans.audit_queries import fact_staging_drift, key_profile, staging_drift
from kicksnap.plans.daily_run import TablePaths, daily_run, load_late_rows, stage_new_days
from kicksnap.plans.named_tables import FACT, build_tables
from kicksnap.plans.staging import late_listings, stage_listings
from kicksnap.plans.table_queries import facts, late_rows_dropped, staged
from kicksnap.plans.table_queries import load_late_rows as late_rows_query
from kicksnap.schemas import FACT_COLUMNS, FACT_SCHEMA, STAGING_COLUMNS
from kicksnap.session import new_work_dir, shared_dir
from kicksnap.sources.loads import start_load
from kicksnap.sources.merges import merged_days
from kicksnap.sources.sinks import write_full, write_touched_partitions
from kicksnap.sources.tables import read_fact, read_staging
from tests.rows import chart_df, scrape, scrapes_df


def test_interrupted_load_is_completed(spark):
    first = [scrape("A", "2024-01-01 10:00:00")]
    new = [scrape("A", f"2024-01-0{d} 10:00:00") for d in (2, 3, 4)] + [scrape(None, "2024-01-04 11:00:00")]
    raw, chart, root = scrapes_df(spark, first + new), chart_df(spark), new_work_dir(spark, "test-stop")
    paths = TablePaths(root)
    daily_run(spark, scrapes_df(spark, first), chart, root)
    # the run that stops: its record, and only the latest of its three days
    start_load(spark, paths.staging, 20240101)
    start_load(spark, paths.fact, 20240101)
    write_touched_partitions(stage_listings(raw, chart, mark=20240101).where("day = 4"), paths.staging)
    assert mark_value(read_staging(spark, paths.staging)) == 20240104
    for _ in range(2):
        daily_run(spark, raw, chart, root)
        days = Counter((r["id"], r["day"]) for r in read_staging(spark, paths.staging).collect())
        assert days == {("A", 1): 1, ("A", 2): 1, ("A", 3): 1, ("A", 4): 1, (None, 4): 1}
        assert {r["day"] for r in read_fact(spark, paths.fact).where("id = 'A'").collect()} == {1, 2, 3, 4}


def test_new_day_replaces_a_stored_row_of_another_day(spark):
    chart, root = chart_df(spark), new_work_dir(spark, "test-moved")
    path = TablePaths(root).staging
    daily_run(spark, scrapes_df(spark, [scrape("A", "2024-01-01 10:00:00"), scrape("B", "2024-01-02 10:00:00")]), chart, root)
    wrong = read_staging(spark, path).where("id = 'A'").selectExpr(
        *["'A20240103' AS dwid" if c == "dwid" else c for c in STAGING_COLUMNS])
    write_touched_partitions(spark.createDataFrame(wrong.collect(), wrong.schema), path)
    stage_new_days(spark, scrapes_df(spark, [scrape("A", "2024-01-03 10:00:00")]), chart, path)
    assert sorted((r["dwid"], r["day"]) for r in read_staging(spark, path).collect()) == [("A20240103", 3), ("B20240102", 2)]


def test_late_listings_are_matched_by_the_parts_of_stored_keys(spark):
    """Made-up stored keys, some of them repeated, NULL or without a date at the end."""
    raw = scrapes_df(spark, [scrape(i, f"{day} 09:00:00") for i in ("A", "A1", " B", "") for day in ("2024-01-01", "2024-01-02")])
    keys = ["A20240101", "A20240101", "A120240102", "B20240102", " B20240101", "20240101", "A2024-1-2", "A20240230", "0240102", "", None]
    staging = spark.createDataFrame([(key,) for key in keys], "dwid string")
    late = late_listings(raw, chart_df(spark), staging, 20240131)
    assert sorted(r.dwid for r in late.collect()) == ["20240102", "A120240101", "A20240102", "B20240101"]
    # the product-days keep the partitioning of their latest scrapes
    assert "hashpartitioning(dwid" not in late._jdf.queryExecution().executedPlan().toString()


def test_late_rows_are_written_once_for_the_merge(spark):
    chart, root, work = chart_df(spark), new_work_dir(spark, "test-late-once"), f"{shared_dir(spark)}/kicksnap"
    stored = [scrape("A", "2024-01-01 10:00:00")]
    daily_run(spark, scrapes_df(spark, stored), chart, root)
    copies = lambda: [n for n in os.listdir(work.removeprefix("file:")) if n.startswith("fact-source")]
    before = copies()
    assert load_late_rows(spark, scrapes_df(spark, [*stored, scrape("B", "2024-01-01 09:00:00")]), chart, root).count() == 1
    assert read_fact(spark, TablePaths(root).fact).count() == 2 and copies() == before


def test_days_of_a_merge_come_from_its_folders(spark):
    rows = spark.createDataFrame([("A", 2024, 1, 1), ("B", 2024, 1, 1), ("C", None, 1, None)], "id string, year int, month int, day int")
    folder = new_work_dir(spark, "test-merge-days")
    for part, days in ((rows, {(2024, 1, 1), (None, 1, None)}), (rows.limit(0), set())):
        write_full(part, folder)
        assert merged_days(spark.read.schema(rows.schema).parquet(folder)) == days


def test_late_rows_are_added_once(spark):
    stored = [scrape("A", "2024-01-01 10:00:00"), scrape("A", "2024-01-03 10:00:00")]
    late = [scrape("B", "2024-01-01 09:00:00"), scrape("B", "2024-01-01 12:00:00", price=80.0), scrape("C", "2024-01-02 08:00:00"),
            scrape("A", "2024-01-01 22:00:00", price=1.0), scrape("D", "2024-01-04 08:00:00"), scrape("E", "2024-01-02 08:00:00", price=0.0)]
    chart, root = chart_df(spark), new_work_dir(spark, "test-late-rows")
    daily_run(spark, scrapes_df(spark, stored), chart, root)
    raw = scrapes_df(spark, stored + late)
    added = load_late_rows(spark, raw, chart, root).collect()
    assert sorted((r["dwid"], r["price_original"], r["sizes"]) for r in added) == [("B20240101", 80.0, ["9"]), ("C20240102", 100.0, ["9"])]
    assert load_late_rows(spark, raw, chart, root).count() == 0
    for table in (read_staging(spark, TablePaths(root).staging), read_fact(spark, TablePaths(root).fact)):
        assert sorted((r["dwid"], r["price_original"]) for r in table.collect()) == [
            ("A20240101", 100.0), ("A20240103", 100.0), ("B20240101", 80.0), ("C20240102", 100.0)]


def test_late_rows_are_those_the_audit_lists(spark, odd):
    listed = {(r["id"], r["day"]) for r in late_rows_dropped(spark, odd).collect()}
    got = late_rows_query(spark, odd).selectExpr("id", "make_date(year, month, day) AS day").collect()
    assert len(got) == len(listed) and {(r["id"], r["day"]) for r in got} == listed


def test_named_tables_are_replaced(spark):
    root, folder = new_work_dir(spark, "test-named"), new_work_dir(spark, "test-landing")
    rows = [scrape("A", "2024-01-01 10:00:00"), scrape("A", "2024-01-01 11:00:00"), scrape(None, None)]
    scrapes_df(spark, rows).write.parquet(f"{folder}/scrapes")
    chart_df(spark).withColumnRenamed("cm", "mondo_cm").write.parquet(f"{folder}/chart")
    for _ in range(2):
        got = build_tables(spark, f"{folder}/scrapes", f"{folder}/chart", root).collect()
        assert [tuple(r) for r in got] == [
            ("raw", "raw_product_shoes", "view", 3), ("staging", "shoe_size_map", "table", 3),
            ("staging", "stg_product_shoes", "table", 2), ("marts", "fact_product_shoes", "table", 2)]
    assert spark.table(FACT).columns == FACT_COLUMNS


def test_named_tables_replace_other_relations(spark):
    root, folder = new_work_dir(spark, "test-other"), new_work_dir(spark, "test-landing")
    scrapes_df(spark, [scrape("A", "2024-01-01 10:00:00")]).write.parquet(f"{folder}/scrapes")
    chart_df(spark).withColumnRenamed("cm", "mondo_cm").write.parquet(f"{folder}/chart")
    for name in ("raw.raw_product_shoes", "staging.shoe_size_map", "staging.stg_product_shoes", FACT):
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name.split('.')[0]}")
        for kind in ("VIEW", "TABLE"):
            if spark.catalog.tableExists(name) and (spark.catalog.getTable(name).tableType == "VIEW") == (kind == "VIEW"):
                spark.sql(f"DROP {kind} {name}")
    path = new_work_dir(spark, "test-columns")
    spark.range(3).write.parquet(path)
    spark.sql(f"CREATE TABLE raw.raw_product_shoes (id BIGINT) USING parquet LOCATION '{path}'")
    spark.sql(f"CREATE TABLE staging.shoe_size_map (id BIGINT) USING parquet LOCATION '{path}'")
    spark.sql(f"CREATE VIEW {FACT} AS SELECT 1 AS one")
    got = build_tables(spark, f"{folder}/scrapes", f"{folder}/chart", root).collect()
    assert [(r["kind"], r["row_count"]) for r in got] == [("view", 1), ("table", 3), ("table", 1), ("table", 1)]
    assert spark.table(FACT).columns == FACT_COLUMNS
    kept = [t.name for t in spark.catalog.listTables("staging") if t.name.startswith("shoe_size_map_replaced_")]
    assert spark.table(f"staging.{kept[0]}").count() == 3


def _row(dwid, title="t", extra="{}", price=1.0):
    return ("nike", dwid, 2024, 1, 1, "A", title, "s", "u", None, price, 1.0, "men", "adult", extra)


def test_drift_cases(spark):
    fact = [_row("same", extra='{"a":1,"b":[1,2]}'), _row("order", extra='{"b":[2,1]}'), _row("null", title=None), _row("text", extra="{x"),
            _row("nan", price=float("nan")), _row("only in fact"), _row("two", title="old"), _row("two", title="t"), _row(None)]
    staging = [_row("same", extra='{"b": [1,2], "a": 1}'), _row("order", extra='{"b":[1,2]}'), _row("null", title=""), _row("text", extra="{ x"),
               _row("nan", price=float("nan")), _row("new"), _row("new"), _row("two", title="t", price=2.0), _row(None)]
    got = staging_drift(spark.createDataFrame(staging, FACT_SCHEMA), spark.createDataFrame(fact, FACT_SCHEMA)).collect()
    assert {r["dwid"]: (r["missing"], r["changed"]) for r in got} == {
        "order": (False, ["extra"]), "null": (False, ["title"]), "text": (False, ["extra"]), "new": (True, []),
        "two": (False, ["title", "price_sale"])}


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_drift_matches_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    sides = []
    for table in (staged(spark, folder), facts(spark, folder)):
        values = defaultdict(lambda: defaultdict(set))
        for r in table.drop("extra").collect():
            if r["id"] is not None and r["dwid"] is not None:
                for c in r.asDict():
                    values[r["id"], r["dwid"]][c].add(r[c])
        sides.append(values)
    want = {}
    for pair, known in sides[0].items():
        held = sides[1].get(pair)
        changed = [c for c in FACT_COLUMNS if held and held[c] - known[c]]
        if held is None or changed:
            want[pair] = (held is None, changed)
    got = {(r["id"], r["dwid"]): (r["missing"], [c for c in r["changed"] if c != "extra"]) for r in fact_staging_drift(spark, folder).collect()}
    assert {k: v for k, v in got.items() if v != (False, [])} == want


def test_key_profile(spark):
    extras = ['{"a":1,"":null,"o":{"in":1}}', '{"a":"x","l":[],"t":true}', '{"a":2.5}', "[1]", '{"a":1} x', None]
    fact = [_row("d", extra=e) for e in extras] + [(None, *_row("d", extra='{"a":1}')[1:])]
    got = {tuple(r) for r in key_profile(spark.createDataFrame(fact, FACT_SCHEMA)).collect()}
    assert got == {("nike", "a", "number", 2, 6), ("nike", "a", "string", 1, 6), ("nike", "", "null", 1, 6), ("nike", "o", "object", 1, 6),
                   ("nike", "l", "array", 1, 6), ("nike", "t", "boolean", 1, 6), (None, "a", "number", 1, 1)}
