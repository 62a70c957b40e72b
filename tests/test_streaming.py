"""The streaming latest-scrape job equals the batch job, whatever the file split, across a restart."""

from collections import Counter

import pytest

from kicksnap.operators.dedup import latest_per_day
from kicksnap.session import new_work_dir
from kicksnap.sources.tables import ingest_raw_scrapes, table_path
from kicksnap.streaming.latest import LATEST_COLUMNS, run_latest_scrapes


def test_stream_matches_batch_across_restart(spark, sf01):
    raw = ingest_raw_scrapes(spark, table_path(sf01, "shoe_scrapes"))
    landing = new_work_dir(spark, "test-landing")
    work = new_work_dir(spark, "test-stream")
    first, second = raw.randomSplit([0.5, 0.5], seed=7)
    first.repartition(3).write.parquet(f"{landing}/part1")
    run_latest_scrapes(spark, f"{landing}/part1", f"{work}/out1", f"{work}/ck1")
    # the stream restarts from its checkpoint over a folder that now holds more files
    second.repartition(2).write.mode("append").parquet(f"{landing}/part1")
    got = run_latest_scrapes(spark, f"{landing}/part1", f"{work}/out1", f"{work}/ck1", max_files_per_trigger=1)
    want = latest_per_day(raw).select(*LATEST_COLUMNS)
    assert Counter(got.collect()) == Counter(want.collect())


def test_stream_staging_matches_batch_staging(spark, odd):
    from kicksnap.plans.size_queries import chart
    from kicksnap.plans.staging import stage_listings
    from kicksnap.streaming.staging import run_stream_staging

    raw = ingest_raw_scrapes(spark, table_path(odd, "shoe_scrapes"))
    landing = new_work_dir(spark, "test-landing-staging")
    work = new_work_dir(spark, "test-stream-staging")
    early, late = raw.randomSplit([0.6, 0.4], seed=3)
    early.repartition(2).write.parquet(landing)
    run_stream_staging(spark, landing, chart(spark, odd), f"{work}/out", f"{work}/ck")
    late.repartition(2).write.mode("append").parquet(landing)
    got = run_stream_staging(spark, landing, chart(spark, odd), f"{work}/out", f"{work}/ck")
    want = stage_listings(raw, chart(spark, odd))
    keyed = "dwid IS NOT NULL"
    assert Counter(got.where(keyed).collect()) == Counter(want.where(keyed).collect())
    assert got.where("dwid IS NULL").count() == want.where("dwid IS NULL").count()


def test_every_late_scrape_counts(spark):
    from tests.rows import scrape, scrapes_df

    landing = new_work_dir(spark, "test-landing-nolimit")
    work = new_work_dir(spark, "test-stream-nolimit")
    scrapes_df(spark, [scrape("A1", "2024-01-01 10:00:00", price=10.0),
                       scrape("A1", "2024-01-10 10:00:00", price=20.0)]).write.mode("append").parquet(landing)
    run_latest_scrapes(spark, landing, f"{work}/out", f"{work}/ck")
    scrapes_df(spark, [scrape("A1", "2024-01-01 12:00:00", price=11.0)]).write.mode("append").parquet(landing)
    got = run_latest_scrapes(spark, landing, f"{work}/out", f"{work}/ck")
    prices = {(r["id"], str(r["day"])): r["price_sale"] for r in got.collect()}
    assert prices == {("A1", "2024-01-01"): 11.0, ("A1", "2024-01-10"): 20.0}


def test_compacted_snapshot_gives_the_same_result(spark, sf01):
    from kicksnap.streaming.latest import compact_batches, latest_snapshot, read_latest_batches

    raw = ingest_raw_scrapes(spark, table_path(sf01, "shoe_scrapes"))
    landing = new_work_dir(spark, "test-landing-compact")
    work = new_work_dir(spark, "test-stream-compact")
    out = f"{work}/out"
    first, second = raw.randomSplit([0.5, 0.5], seed=11)
    first.repartition(3).write.parquet(landing)
    before = run_latest_scrapes(spark, landing, out, f"{work}/ck", max_files_per_trigger=1)
    want_first = Counter(before.collect())
    upto = compact_batches(spark, out)
    assert upto is not None and latest_snapshot(spark, out) == upto
    assert Counter(read_latest_batches(spark, out).select(*LATEST_COLUMNS).collect()) == want_first
    # later batches land after the snapshot; a read takes the snapshot and only those batches
    second.repartition(2).write.mode("append").parquet(landing)
    got = run_latest_scrapes(spark, landing, out, f"{work}/ck", max_files_per_trigger=1)
    want = Counter(latest_per_day(raw).select(*LATEST_COLUMNS).collect())
    assert Counter(got.collect()) == want
    text = read_latest_batches(spark, out)._jdf.queryExecution().executedPlan().toString()
    assert f"(batch#" in text and f"> {upto})" in text
    assert compact_batches(spark, out) > upto
    assert Counter(read_latest_batches(spark, out).select(*LATEST_COLUMNS).collect()) == want


def test_compacted_staging_stream_matches_batch_staging(spark, odd):
    from kicksnap.plans.size_queries import chart
    from kicksnap.plans.staging import stage_listings
    from kicksnap.streaming.staging import compact_staging, current_staging, run_stream_staging

    raw = ingest_raw_scrapes(spark, table_path(odd, "shoe_scrapes"))
    landing = new_work_dir(spark, "test-landing-staging-compact")
    work = new_work_dir(spark, "test-stream-staging-compact")
    early, late = raw.randomSplit([0.5, 0.5], seed=5)
    early.repartition(2).write.parquet(landing)
    run_stream_staging(spark, landing, chart(spark, odd), f"{work}/out", f"{work}/ck")
    compact_staging(spark, f"{work}/out")
    late.repartition(2).write.mode("append").parquet(landing)
    run_stream_staging(spark, landing, chart(spark, odd), f"{work}/out", f"{work}/ck")
    got = current_staging(spark, f"{work}/out")
    want = stage_listings(raw, chart(spark, odd))
    keyed = "dwid IS NOT NULL"
    assert Counter(got.where(keyed).collect()) == Counter(want.where(keyed).collect())
    assert got.where("dwid IS NULL").count() == want.where("dwid IS NULL").count()


def write_landing_table(spark, folder, in_parts):
    """Two scrapes of one product-day as ``shoe_scrapes.parquet``, a folder of files or a single file."""
    from tests.rows import scrape, scrapes_df

    rows = scrapes_df(spark, [scrape("A1", "2024-01-01 10:00:00", price=10.0), scrape("A1", "2024-01-01 12:00:00", price=11.0)])
    if in_parts:
        rows.repartition(2).write.parquet(f"{folder}/shoe_scrapes.parquet")
    else:
        rows.toPandas().to_parquet(f"{folder}/shoe_scrapes.parquet", coerce_timestamps="us")


@pytest.mark.parametrize("in_parts", [True, False])
def test_latest_scrapes_of_a_table_in_one_or_many_files(spark, tmp_path, in_parts):
    from kicksnap.plans.stream_queries import stream_latest_scrapes

    write_landing_table(spark, tmp_path, in_parts)
    assert [(r["id"], r["price_sale"]) for r in stream_latest_scrapes(spark, str(tmp_path)).collect()] == [("A1", 11.0)]


@pytest.mark.parametrize("in_parts", [True, False])
def test_staging_of_a_table_in_one_or_many_files(spark, tmp_path, in_parts):
    from kicksnap.plans.stream_queries import stream_stage_listings
    from kicksnap.schemas import CHART_SCHEMA

    write_landing_table(spark, tmp_path, in_parts)
    spark.createDataFrame([("men", "9.0", 8.5, 42.5, None)], CHART_SCHEMA).write.parquet(f"{tmp_path}/size_chart.parquet")
    assert [(r["id"], r["price_sale"]) for r in stream_stage_listings(spark, str(tmp_path)).collect()] == [("A1", 11.0)]
