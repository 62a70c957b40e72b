"""Size availability on hand-built fact rows, including repeated, broken and undated rows."""

import datetime as dt

from kicksnap.plans.stock_queries import size_changes, sizes_per_product_day
from kicksnap.schemas import FACT_SCHEMA


def fact_row(id_, y, m, d, extra, brand="nike"):
    dwid = None if id_ is None or y is None else f"{id_}{y:04d}{m:02d}{d:02d}"
    return (brand, dwid, y, m, d, id_, "Shoe", "Men's Shoes", "https://x.example/p", None,
            90.0, 100.0, "men", "adult", extra)


def test_changes_against_previous_day(spark):
    rows = [
        fact_row("A1", 2024, 1, 1, '{"sizes":["9","10","8.5"]}'),
        # a repeated row of the same day with one more size: the day pools both
        fact_row("A1", 2024, 1, 1, '{"sizes":["11"]}'),
        fact_row("A1", 2024, 1, 3, '{"sizes":["10","12"],"color":"red"}'),
        # broken text and a missing list: that day is left out, not read as sold out
        fact_row("A1", 2024, 1, 4, '{"sizes": [broken'),
        fact_row("A1", 2024, 1, 5, '{"color":"red"}'),
        fact_row("A1", 2024, 1, 6, '{"sizes":[]}'),
        fact_row("B2", 2024, 1, 2, '{"sizes":["7",null]}'),
        fact_row("B2", 2024, 2, 30, '{"sizes":["7"]}'),
        fact_row(None, 2024, 1, 2, '{"sizes":["7"]}'),
        fact_row("C3", None, None, None, '{"sizes":["7"]}'),
    ]
    fact = spark.createDataFrame(rows, FACT_SCHEMA)
    got = {(r["id"], r["day"]): r for r in size_changes(sizes_per_product_day(fact)).collect()}
    day = dt.date
    assert set(got) == {("A1", day(2024, 1, 1)), ("A1", day(2024, 1, 3)), ("A1", day(2024, 1, 6)),
                        ("B2", day(2024, 1, 2))}
    first = got[("A1", day(2024, 1, 1))]
    assert first["sizes"] == ["8.5", "9", "10", "11"] and first["n_sizes"] == 4
    assert first["prev_day"] is None and first["sizes_added"] is None and first["sizes_removed"] is None
    second = got[("A1", day(2024, 1, 3))]
    assert second["prev_day"] == day(2024, 1, 1)
    assert second["sizes_added"] == ["12"] and second["sizes_removed"] == ["8.5", "9", "11"]
    last = got[("A1", day(2024, 1, 6))]
    assert last["sizes"] == [] and last["sizes_added"] == [] and last["sizes_removed"] == ["10", "12"]
    assert got[("B2", day(2024, 1, 2))]["sizes"] == ["7"]
