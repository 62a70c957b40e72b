"""Latest-scrape choice, marks, upserts and the scheduled run over small made-up scrapes."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from kicksnap.operators.dedup import latest_per_day
from kicksnap.operators.incremental import DuplicateMergeKeyError, mark_value, merge_upsert
from kicksnap.plans.daily_run import TablePaths, daily_run
from kicksnap.plans.staging import stage_listings
from kicksnap.rules import AS_WRITTEN, INTENDED
from kicksnap.schemas import STAGING_SCHEMA
from kicksnap.session import new_work_dir
from kicksnap.sources.tables import read_fact, read_staging
from tests.rows import chart_df, scrape, scrapes_df


def test_latest_scrape_wins_after_trimming(spark):
    df = scrapes_df(spark, [scrape(" A ", "2024-01-02 09:00:00"), scrape("A", "2024-01-02 10:00:00")])
    staged = stage_listings(df, chart_df(spark)).collect()
    assert [(r["dwid"], r["id"]) for r in staged] == [("A20240102", "A")]


def test_url_breaks_timestamp_ties(spark):
    t = "2024-01-02 10:00:00"
    both = [scrape("A", t, url="https://x.example/a"), scrape("A", t, url="https://x.example/b")]
    assert latest_per_day(scrapes_df(spark, both)).first()["url"] == "https://x.example/b"
    with_null = both + [scrape("A", t, url=None)]
    assert latest_per_day(scrapes_df(spark, with_null)).first()["url"] is None


def test_unpriced_last_scrape_drops_the_day(spark):
    rows = [scrape("A", "2024-01-02 09:00:00", price=50.0), scrape("A", "2024-01-02 20:00:00", price=0.0),
            scrape("B", "2024-01-02 20:00:00", price=None)]
    assert stage_listings(scrapes_df(spark, rows), chart_df(spark)).count() == 0


def test_empty_target_has_mark_zero(spark):
    assert mark_value(spark.createDataFrame([], STAGING_SCHEMA)) == 0


def test_upsert_replaces_every_copy_and_inserts_null_keys(spark):
    target = spark.createDataFrame([("k", 1), ("k", 2), ("j", 3), (None, 4)], "key string, v int")
    batch = spark.createDataFrame([("k", 10), ("n", 11), (None, 12)], "key string, v int")
    got = sorted(merge_upsert(target, batch, ["key"]).collect(), key=lambda r: r["v"])
    assert [(r["key"], r["v"]) for r in got] == [("j", 3), (None, 4), ("k", 10), ("k", 10), ("n", 11), (None, 12)]


def test_upsert_rejects_two_rows_for_one_target_key(spark):
    target = spark.createDataFrame([("k", 1)], "key string, v int")
    batch = spark.createDataFrame([("k", 10), ("k", 11)], "key string, v int")
    with pytest.raises(DuplicateMergeKeyError):
        merge_upsert(target, batch, ["key"])


def _run(spark, root, rows, rules=INTENDED, **kw):
    return daily_run(spark, scrapes_df(spark, rows), chart_df(spark), root, rules, **kw)


def test_day_by_day_equals_full_refresh(spark):
    day1 = [scrape("A", "2024-01-01 10:00:00"), scrape("B", "2024-01-01 11:00:00")]
    day2 = [scrape("A", "2024-01-02 10:00:00", price=90.0)]
    day3 = [scrape("B", "2024-01-03 10:00:00")]
    root = new_work_dir(spark, "test-run")
    _run(spark, root, day1)
    _run(spark, root, day1 + day2)
    report = _run(spark, root, day1 + day2 + day3)
    full_root = new_work_dir(spark, "test-full")
    _run(spark, full_root, day1 + day2 + day3, full_refresh=True)
    p, q = TablePaths(root), TablePaths(full_root)
    assert Counter(read_fact(spark, p.fact).collect()) == Counter(read_fact(spark, q.fact).collect())
    assert Counter(read_staging(spark, p.staging).collect()) == Counter(read_staging(spark, q.staging).collect())
    assert read_fact(spark, p.fact).count() == 4
    assert {r["test"]: r["passed"] for r in report.where("column_name = 'dwid'").collect()} == {
        "unique": True, "not_null": True}


def test_late_rows_for_staged_days_are_ignored(spark):
    root = new_work_dir(spark, "test-late")
    day1 = [scrape("A", "2024-01-01 10:00:00"), scrape("A", "2024-01-02 10:00:00")]
    _run(spark, root, day1)
    late = [scrape("A", "2024-01-01 23:00:00", price=1.0), scrape("C", "2024-01-02 12:00:00")]
    _run(spark, root, day1 + late)
    staged = read_staging(spark, TablePaths(root).staging)
    assert staged.count() == 2 and staged.where("price_original = 1.0").count() == 0


def test_as_written_staging_keeps_one_row_per_product(spark):
    root = new_work_dir(spark, "test-aw")
    _run(spark, root, [scrape("A", "2024-01-01 10:00:00")], AS_WRITTEN)
    _run(spark, root, [scrape("A", "2024-01-01 10:00:00"), scrape("A", "2024-01-02 10:00:00")], AS_WRITTEN)
    p = TablePaths(root)
    assert read_staging(spark, p.staging).count() == 1
    assert read_fact(spark, p.fact).count() == 2


def test_one_day_backfill_touches_only_that_day(spark):
    root = new_work_dir(spark, "test-backfill")
    rows = [scrape("A", "2024-01-01 10:00:00"), scrape("A", "2024-01-02 10:00:00")]
    _run(spark, root, rows)
    p = TablePaths(root)
    before = {(r["day"], r["title"]) for r in read_fact(spark, p.fact).collect()}
    staged = read_staging(spark, p.staging).withColumn("title", F.lit("changed"))
    from kicksnap.plans.daily_run import fact_source, merge_into_fact

    merge_into_fact(spark, fact_source(staged, None, 2024, 1, 2), p.fact)
    after = {(r["day"], r["title"]) for r in read_fact(spark, p.fact).collect()}
    assert before == {(1, "Shoe"), (2, "Shoe")} and after == {(1, "Shoe"), (2, "changed")}


def test_rerun_changes_nothing(spark):
    rows = [scrape("A", "2024-01-01 10:00:00"), scrape("B", "2024-01-02 11:00:00"), scrape(None, "2024-01-02 12:00:00")]
    root = new_work_dir(spark, "test-rerun")
    _run(spark, root, rows)
    p = TablePaths(root)
    staging_before = Counter(read_staging(spark, p.staging).collect())
    fact_before = Counter(read_fact(spark, p.fact).collect())
    _run(spark, root, rows)
    assert Counter(read_staging(spark, p.staging).collect()) == staging_before
    # a fact row without an id never matches, so each run inserts it again
    fact_after = Counter(read_fact(spark, p.fact).collect())
    assert {k: v for k, v in fact_after.items() if k["id"] is not None} == \
        {k: v for k, v in fact_before.items() if k["id"] is not None}


def test_input_order_and_partitioning_do_not_matter(spark, sf01):
    from kicksnap.plans.listing_queries import scrapes
    from kicksnap.plans.size_queries import chart

    raw = scrapes(spark, sf01)
    a = stage_listings(raw, chart(spark, sf01))
    b = stage_listings(raw.repartition(13).orderBy(F.rand(5)), chart(spark, sf01))
    assert Counter(a.collect()) == Counter(b.collect())


def test_upsert_with_a_hot_key_and_null_keys_matches_brute_force(spark):
    from collections import Counter

    # made-up rows: key ("H", 1) fills a third of the target, and NULL keys are common
    target = ([("H", 1, f"old{i}") for i in range(40)] + [(None, 1, f"n{i}") for i in range(30)]
              + [("A", i, "a") for i in range(50)])
    batch = [("H", 1, "new"), ("A", 3, "a3"), ("B", 7, "b7"), (None, 1, "nb"), ("A", None, "an")]
    schema = "k1 string, k2 int, v string"
    got = merge_upsert(spark.createDataFrame(target, schema), spark.createDataFrame(batch, schema),
                       ["k1", "k2"])

    def brute():
        by_key = {(r[0], r[1]): r for r in batch if r[0] is not None and r[1] is not None}
        out = [by_key.get((t[0], t[1]), t) if t[0] is not None and t[1] is not None else t for t in target]
        known = {(t[0], t[1]) for t in target}
        return out + [r for r in batch if r[0] is None or r[1] is None or (r[0], r[1]) not in known]

    assert Counter(tuple(r) for r in got.collect()) == Counter(brute())
    text = got._jdf.queryExecution().executedPlan().toString()
    assert "FullOuter" not in text and "LeftOuter" in text and "LeftAnti" in text
