"""Days rebuilt from all scrapes, against a plain pass over the collected rows; the rows of the second test are made up."""

import datetime as dt
from collections import Counter

import pytest

from kicksnap.plans import daily_run as R
from kicksnap.plans import restaging
from kicksnap.plans.listing_queries import scrapes
from kicksnap.plans.size_queries import chart
from kicksnap.plans.staging import stage_listings
from kicksnap.plans.table_queries import facts, staged
from kicksnap.session import new_work_dir
from kicksnap.sources.tables import read_fact, read_staging
from kicksnap.schemas import STAGING_COLUMNS
from tests.compare import spark_rows
from tests.rows import chart_df, scrape, scrapes_df

FIRST, LAST = dt.date(2024, 2, 20), dt.date(2024, 2, 29)


def rows_of(df):
    return list(spark_rows(df.select(*STAGING_COLUMNS)).elements())


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_a_plain_pass(spark, request, which):
    folder = request.getfixturevalue(which)
    out = restaging.restage_days(spark, folder).cache()
    raw = scrapes(spark, folder).where("date(loaded_at) between '2024-02-20' and '2024-02-29'")
    rebuilt = rows_of(stage_listings(raw, chart(spark, folder)))
    keys = {r[0] for r in rebuilt} - {None}
    assert keys

    def in_range(r):
        return None not in r[1:4] and (2024, 2, 20) <= r[1:4] <= (2024, 2, 29)

    staging = [r for r in rows_of(staged(spark, folder)) if not in_range(r) and r[0] not in keys]
    assert Counter(rows_of(out.where("model = 'staging'"))) == Counter(staging + rebuilt)
    by_key = {(r[4], r[0]): r for r in rebuilt if None not in (r[4], r[0])}
    fact = rows_of(facts(spark, folder))
    known = {(r[4], r[0]) for r in fact}
    merged = [by_key.get((r[4], r[0]), r) for r in fact] + [r for r in rebuilt if (r[4], r[0]) not in by_key or (r[4], r[0]) not in known]
    assert Counter(rows_of(out.where("model = 'fact'"))) == Counter(merged)


def test_late_and_corrected_scrapes_arrive(spark, monkeypatch):
    root = new_work_dir(spark, "test-restage")
    paths, sizes = R.TablePaths(root), chart_df(spark)
    rows = [scrape("A", "2024-02-21 10:00:00"), scrape("B", "2024-02-21 10:00:00"), scrape("C", "2024-03-05 10:00:00")]
    R.daily_run(spark, scrapes_df(spark, rows), sizes, root)
    rows += [scrape("A", "2024-02-21 12:00:00", price=80.0), scrape("B", "2024-02-21 12:00:00", price=None),
             scrape("late", "2024-02-29 23:59:59"), scrape("outside", "2024-03-01 00:00:00")]
    raw = scrapes_df(spark, rows)

    def prices(table):
        return {r["id"]: r["price_sale"] for r in table.collect()}

    def stop(*args, **kwargs):
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(restaging, "merge_into_fact", stop)
        with pytest.raises(InterruptedError):
            restaging.restage(spark, raw, sizes, root, FIRST, LAST)
    staging = {"A": 80.0, "C": 100.0, "late": 100.0}
    assert prices(read_staging(spark, paths.staging)) == staging
    assert prices(read_fact(spark, paths.fact)) == {"A": 100.0, "B": 100.0, "C": 100.0}
    # the next daily run finds the fact behind and merges what was rebuilt
    R.daily_run(spark, raw, sizes, root)
    assert prices(read_fact(spark, paths.fact)) == {**staging, "B": 100.0}
    restaging.restage(spark, raw, sizes, root, FIRST, LAST)
    assert prices(read_staging(spark, paths.staging)) == staging
    assert prices(read_fact(spark, paths.fact)) == {**staging, "B": 100.0}
