"""Physical-plan properties: broadcast chart, map-side top-1, pushed day filter, no Python."""

import pytest

from kicksnap.plans import size_queries
from kicksnap.plans.listing_queries import scrapes
from kicksnap.plans.size_queries import chart
from kicksnap.plans.staging import stage_listings
from kicksnap.plans.table_queries import staged
from kicksnap.operators.export import day_rows
from kicksnap.operators.quality import check_not_null


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_staging_plan(spark, sf01):
    text = plan(stage_listings(scrapes(spark, sf01), chart(spark, sf01)))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text
    assert "WindowGroupLimit" in text
    assert "SortMergeJoin" not in text
    assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_incremental_day_filter_reaches_scan(spark, sf01):
    df = stage_listings(scrapes(spark, sf01), chart(spark, sf01), mark=20240315)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(loaded_at), GreaterThanOrEqual(loaded_at,2024-03-16" in text


def test_day_export_prunes_partitions(spark, sf01):
    from kicksnap.schemas import PARTITION_COLUMNS
    from kicksnap.session import new_work_dir
    from kicksnap.sources.sinks import write_full
    from kicksnap.sources.tables import read_fact
    from kicksnap.plans.table_queries import facts

    path = new_work_dir(spark, "test-prune")
    write_full(facts(spark, sf01), path, PARTITION_COLUMNS)
    text = plan(day_rows(read_fact(spark, path), "2024", "02", "09"))
    assert "PartitionFilters: [isnotnull(year" in text


def test_null_checks_scan_once(spark, sf01):
    text = plan(check_not_null(staged(spark, sf01), ["dwid", "id", "title"]))
    assert text.count("FileScan") == 1


def test_fact_merge_reads_only_touched_days(spark, sf01):
    from kicksnap.operators.incremental import rows_of_days, touched_days
    from kicksnap.plans.table_queries import facts
    from kicksnap.schemas import PARTITION_COLUMNS
    from kicksnap.session import new_work_dir
    from kicksnap.sources.sinks import write_full
    from kicksnap.sources.tables import read_fact

    path = new_work_dir(spark, "test-merge-prune")
    write_full(facts(spark, sf01), path, PARTITION_COLUMNS)
    source = staged(spark, sf01).where("year = 2024 AND month = 2 AND day = 14")
    text = plan(rows_of_days(read_fact(spark, path), touched_days(source).collect()))
    assert "PartitionFilters: [isnotnull(year" in text and "(year#" in text


def test_mark_of_a_partitioned_table_reads_no_data_file(spark, sf01):
    from kicksnap.operators.incremental import high_water_mark, mark_value
    from kicksnap.plans.table_queries import facts
    from kicksnap.schemas import PARTITION_COLUMNS
    from kicksnap.session import new_work_dir
    from kicksnap.sources.sinks import write_full
    from kicksnap.sources.tables import read_fact

    path = new_work_dir(spark, "test-mark-metadata")
    write_full(facts(spark, sf01), path, PARTITION_COLUMNS)
    stored = read_fact(spark, path)
    spark.conf.set("spark.sql.optimizer.metadataOnly", "true")
    try:
        text = plan(high_water_mark(stored))
    finally:
        spark.conf.set("spark.sql.optimizer.metadataOnly", "false")
    assert "LocalTableScan" in text and "FileScan" not in text
    assert mark_value(stored) == high_water_mark(stored).first()["mark"]
    assert spark.conf.get("spark.sql.optimizer.metadataOnly") == "false"


def test_rows_without_a_key_are_found_at_the_scan(spark, sf01):
    text = plan(stage_listings(scrapes(spark, sf01), chart(spark, sf01)))
    assert "PushedFilters: [IsNotNull(id), IsNotNull(loaded_at)]" in text
    assert "PushedFilters: [Or(IsNull(id),IsNull(loaded_at))]" in text


def test_exploded_size_plan_reads_the_scrapes_once(spark, sf01):
    from kicksnap.operators.listing import filter_priced
    from kicksnap.operators.sizes import attach_sizes_exploded
    from kicksnap.plans.staging import product_days

    days = filter_priced(product_days(scrapes(spark, sf01)))
    text = plan(attach_sizes_exploded(days, chart(spark, sf01)))
    assert "shoe_scrapes" not in text
    assert text.count("size-products-") >= 2


@pytest.mark.parametrize("query", [size_queries.convert_exact, size_queries.convert_tolerance, size_queries.convert_bare_number])
def test_labels_are_analysed_once_distinct(spark, sf01, query):
    text = plan(query(spark, sf01))
    assert not [line for line in text.splitlines() if "Filter" in line and "regexp_extract" in line]
