"""Size-label conversion against hand-worked cases, under both rule presets.

The chart below is a small test chart: real rows plus made-up centimetre values and duplicate
rows, so the centimetre band and the preferred-row choice have something to act on."""

import pytest
from pyspark.sql import functions as F

from kicksnap.functions import sizes as S
from kicksnap.operators.sizes import chart_rows, convert_triples
from kicksnap.plans import size_queries
from kicksnap.rules import AS_WRITTEN, INTENDED
from kicksnap.schemas import CHART_SCHEMA
from tests.rows import scrape, scrapes_df

CHART = [
    ("men", "8.5", 8.0, 42.0, 26.1),
    ("men", "9.0", 8.5, 42.5, 27.0),
    ("men", "9.5", 9.0, 43.0, None),
    ("men", "10.5", 10.0, 44.5, None),
    ("women", "7.0", 5.0, 38.0, None),
    ("kids", "1Y", 13.0, 32.0, None),
    ("kids", "5Y", 4.0, 37.0, None),
    ("MEN", "7Y", 9.0, 43.0, None),
    ("kids", "3C", 2.5, 18.0, 9.0),
    ("kids", "12C", 11.5, 29.5, 18.0),
]

# label, group, brand, intended result, as-written result
CASES = [
    ("US 9", "men", "nike", ["9"], ["10"]),
    ("us m 9.5", "men", "nike", ["9.5"], ["11"]),
    ("UKM8", "men", "nike", ["8.5"], ["9"]),
    ("EU 42", "men", "nike", ["8.5"], []),
    ("EUR 38", "women", "nike", ["7"], []),
    ("42.5", "men", "nike", ["9"], []),
    ("8", "men", "asics", ["8.5"], []),
    ("42", "men", "hoka", [], []),
    ("18", "kids", "nike", ["3"], ["12", "3"]),
    ("3.5Y", "kids", "nike", ["3.5"], ["5"]),
    ("12C", "kids", "nike", ["12"], []),
    ("UK 13", "kids", "nike", ["1"], ["1"]),
    ("27 CM", "men", "nike", ["9"], ["9"]),
    ("JP 26", "men", "nike", ["8.5"], []),
    ("EU 42 / US 9", "men", "nike", ["42"], []),
    ("9-10", "men", "nike", ["9.5"], []),
    ("ONE SIZE", "men", "nike", [], []),
]


@pytest.fixture(scope="module")
def chart(spark):
    df = spark.createDataFrame(CHART, "grp string, us string, uk double, eu double, cm double")
    return df.withColumn("grp", F.lower("grp"))


@pytest.mark.parametrize("rules", [INTENDED, AS_WRITTEN], ids=lambda r: r.name)
def test_size_cases(spark, chart, rules):
    triples = spark.createDataFrame([(c[0], c[2], c[1]) for c in CASES], "label string, brand string, grp string")
    got = {r["label"]: sorted(r["us_sizes"]) for r in convert_triples(triples, chart, rules).collect()}
    want = {c[0]: sorted(c[3] if rules is INTENDED else c[4]) for c in CASES}
    assert got == want


def test_preferred_rows_drop_youth_duplicate(chart):
    rows = {(r["grp"], r["us"]) for r in chart_rows(chart).collect()}
    assert ("men", "7Y") not in rows and ("men", "9.5") in rows
    assert len(rows) == len(CHART) - 1


def test_label_parts(spark):
    df = spark.createDataFrame([("3.5y",), ("12C",), ("27 CM",), ("YOUTH 5",), ("10.55",), ("EU 39 1/3",)], "label string")
    out = df.select("label", S.kids_token("label").alias("k"), S.size_number("label").alias("n"),
                    S.unit_flags("label").alias("f")).collect()
    got = {r["label"]: (r["k"], None if r["n"] is None else str(r["n"]), r["f"]["has_cm"]) for r in out}
    assert got == {
        "3.5y": ("3.5", "3.5", False),
        "12C": ("12", "12.0", False),
        "27 CM": (None, "27.0", True),
        "YOUTH 5": (None, "5.0", False),
        "10.55": (None, "10.5", False),
        "EU 39 1/3": (None, "39.0", False),
    }


def test_sizes_sorted_numerically(spark):
    df = spark.createDataFrame([(["10", "9.5", "9", "10", "12"],)], "a array<string>")
    assert df.select(S.sort_sizes("a")).first()[0] == ["9", "9.5", "10", "12"]


@pytest.mark.parametrize("which", ["sf01", "odd"])
@pytest.mark.parametrize("rules", [INTENDED, AS_WRITTEN], ids=lambda r: r.name)
def test_inline_and_exploded_plans_agree(spark, request, which, rules):
    from kicksnap.operators.listing import filter_priced
    from kicksnap.operators.sizes import attach_sizes_exploded, attach_sizes_inline
    from kicksnap.plans.listing_queries import scrapes
    from kicksnap.plans.size_queries import chart as load_chart
    from kicksnap.plans.staging import product_days

    folder = request.getfixturevalue(which)
    days = filter_priced(product_days(scrapes(spark, folder)))
    ch = load_chart(spark, folder)
    inline = attach_sizes_inline(days, ch, rules).select("dwid", "id", "sizes")
    exploded = attach_sizes_exploded(days, ch, rules).select("dwid", "id", "sizes")
    key = lambda r: (r["dwid"] or "", r["id"] or "", r["sizes"])
    assert sorted(inline.collect(), key=key) == sorted(exploded.collect(), key=key)


def test_matches_of_one_system(spark, tmp_path):
    """Made-up entries: repeated, empty and unreadable labels, and sizes that no chart row matches."""
    extra = '{"sizes":["18","18","99","27 CM","5 CM","EU 42","US 9","M","",null,{"size":""}]}'
    rows = [scrape(extra=extra), scrape(extra=extra), scrape(gender="Women", extra='{"sizes":["18","27 CM"]}'), scrape(extra=None)]
    chart = [("men", "8.5", 8.0, 42.0, 26.9), ("men", "9.0", 18.0, 42.5, 27.0), ("men", None, 18.0, 44.0, 27.1), ("men", "1", 1.0, 1.0, None)]
    scrapes_df(spark, rows).write.parquet(f"{tmp_path}/shoe_scrapes.parquet")
    spark.createDataFrame(chart, CHART_SCHEMA).write.parquet(f"{tmp_path}/size_chart.parquet")

    def found(query):
        return sorted(tuple(r)[:1] + tuple(r)[2:] for r in query(spark, str(tmp_path)).na.fill("-").collect())

    assert found(size_queries.convert_bare_number) == [
        ("18", "men", "-", "UK"), ("18", "men", "9.0", "UK"), ("18", "women", "-", "-"), ("99", "men", "-", "-")]
    assert found(size_queries.convert_tolerance) == [
        ("27 CM", "men", "-"), ("27 CM", "men", "8.5"), ("27 CM", "men", "9.0"), ("27 CM", "women", "-"), ("5 CM", "men", "-")]
    assert found(size_queries.convert_exact) == [("EU 42", "men", "8.5")]
