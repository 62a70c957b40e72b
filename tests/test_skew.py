"""A hot key: one product-day holding half of all scrapes.

The copies below are made up for the test: every sf0.01 scrape is repeated under the id " HOT "
and moved onto one calendar day, keeping its time of day, so that one (id, day) group is as
large as the rest of the table together.  The latest scrape per product-day is checked against
a brute-force pass in Python, and the plan must shrink the hot group before the shuffle.
"""

from collections import Counter

from pyspark.sql import functions as F

from kicksnap.operators.dedup import latest_per_day
from kicksnap.plans.listing_queries import scrapes
from kicksnap.plans.size_queries import chart
from kicksnap.plans.staging import stage_listings
from kicksnap.schemas import RAW_COLUMNS

HOT_DAY = "2024-02-10"


def with_hot_day(raw):
    time_of_day = F.expr("loaded_at - CAST(date_trunc('DAY', loaded_at) AS TIMESTAMP_NTZ)")
    hot = raw.withColumns({
        "id": F.lit(" HOT "),
        "loaded_at": F.lit(HOT_DAY).cast("timestamp_ntz") + time_of_day,
    })
    return raw.unionByName(hot)


def brute_latest(rows):
    """Max per (id, day) of (loaded_at, NULL url, url, other columns), NULLs lowest."""
    others = [c for c in RAW_COLUMNS if c not in ("id", "loaded_at", "url")]

    def rank(r):
        def hi(v):
            return (v is not None, v)
        return (hi(r["loaded_at"]), r["url"] is None, hi(r["url"]), *[hi(r[c]) for c in others])

    best = {}
    for r in rows:
        k = (r["id"], r["day"])
        if k not in best or rank(r) > rank(best[k]):
            best[k] = r
    return best


def test_hot_product_day_latest_matches_brute_force(spark, sf01):
    raw = with_hot_day(scrapes(spark, sf01))
    total = raw.count()
    keyed = raw.withColumns({"id": F.trim("id"), "day": F.to_date("loaded_at")})
    hot_rows = keyed.where(f"id = 'HOT' AND day = DATE'{HOT_DAY}'").count()
    assert hot_rows * 3 >= total

    want = brute_latest(keyed.collect())
    got = latest_per_day(raw).collect()
    assert len(got) == len(want)
    cols = ["id", "day", *[c for c in RAW_COLUMNS if c != "id"]]
    assert Counter(tuple(r[c] for c in cols) for r in got) == \
        Counter(tuple(r[c] for c in cols) for r in want.values())


def test_hot_group_is_cut_to_one_row_per_task_before_the_shuffle(spark, sf01):
    df = latest_per_day(with_hot_day(scrapes(spark, sf01)))
    text = df._jdf.queryExecution().executedPlan().toString()
    partial = text.index("row_number(), 1, Partial")
    exchange = text.index("Exchange hashpartitioning")
    assert exchange < partial  # the plan prints top-down: the partial limit sits below the shuffle


def test_hot_product_day_stages_once(spark, sf01):
    staged = stage_listings(with_hot_day(scrapes(spark, sf01)), chart(spark, sf01))
    hot = staged.where(F.col("id") == "HOT").groupBy("dwid").count().collect()
    assert all(r["count"] == 1 for r in hot)
    assert staged.where("dwid IS NOT NULL").groupBy("dwid").count().where("count > 1").count() == 0


def test_hot_product_day_latest_with_counts_matches_brute_force(spark, sf01):
    from kicksnap.operators.dedup import latest_per_day_with_counts

    raw = with_hot_day(scrapes(spark, sf01))
    keyed = raw.withColumns({"id": F.trim("id"), "day": F.to_date("loaded_at")})
    rows = keyed.collect()
    want = brute_latest(rows)
    counts = Counter((r["id"], r["day"]) for r in rows)
    got = latest_per_day_with_counts(raw).collect()
    cols = ["id", "day", *[c for c in RAW_COLUMNS if c != "id"]]
    assert Counter(tuple(r[c] for c in cols) + (r["scrapes"],) for r in got) == \
        Counter(tuple(r[c] for c in cols) + (counts[k],) for k, r in want.items())
