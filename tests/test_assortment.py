"""Hand-worked rows (made up) for the reports on what brands list, and for the published fact."""

from kicksnap.plans.assortment_queries import listing_changes, shared_ids
from kicksnap.plans.publishing import QUARANTINE_SCHEMA, publish
from kicksnap.schemas import FACT_SCHEMA
from kicksnap.session import new_work_dir
from kicksnap.sources.tables import read_fact
from tests.rows import scrape, scrapes_df


def fact_row(id_, day, brand="nike", title="t", dwid=None):
    return (brand, dwid or f"{id_}202401{day:02}", 2024, 1, day, id_, title, "s", "u", None, 1.0, 1.0, "men", "adult", "{}")


def test_products_come_and_go(spark):
    rows = [fact_row(i, d) for d, ids in {1: "AB", 2: "BC", 9: "AC", 10: "A"}.items() for i in ids]
    rows += [fact_row("A", 1), fact_row("A", 2, brand=None), fact_row("A", 3, brand=None)]
    out = {(r["brand"], r["day"]): (r["listed"], r["added"], r["returned"], r["gone"]) for r in listing_changes(spark.createDataFrame(rows, FACT_SCHEMA)).collect()}
    assert out == {("nike", 1): (2, 2, 0, 0), ("nike", 2): (2, 1, 0, 1), ("nike", 9): (2, 0, 1, 1), ("nike", 10): (1, 0, 0, 1),
                   (None, 2): (1, 1, 0, 0), (None, 3): (1, 0, 0, 0)}


def test_ids_under_several_brands(spark):
    shop = "https://shop.example/p"
    rows = [scrape("A ", "2024-01-01 10:00:00", shop, brand="Hoka"), scrape("A", "2024-01-01 11:00:00", shop, brand="Asics"),
            scrape("A", "2024-01-01 09:00:00", shop, brand="Hoka"), scrape("A", "2024-01-02 09:00:00", shop, brand="Hoka"),
            scrape("B", "2024-01-01 10:00:00", shop, brand="Hoka"), scrape("B", "2024-01-01 11:00:00", shop, brand=None),
            scrape("C", "2024-01-01 10:00:00", shop, brand="Hoka"), scrape("C", "2024-01-01 09:00:00", shop, brand="Asics"),
            scrape("C", "2024-01-01 11:00:00", shop, brand=None)]
    out = {(r["id"], r["brand"]): (r["scrapes"], r["kept"]) for r in shared_ids(scrapes_df(spark, rows)).collect()}
    assert out == {("A", "hoka"): (2, False), ("A", "asics"): (1, True), ("C", "hoka"): (1, False), ("C", "asics"): (1, False)}


def test_published_rows_replace_the_last_ones(spark):
    root = new_work_dir(spark, "test-publish")
    twice = [fact_row("B", 2), fact_row("B", 2, title="other")]
    for rows, passed, failed in [
            ([fact_row("A", 1), fact_row("A", 1), *twice], ["A"], [["unique dwid"]] * 2),
            ([fact_row("C", 3), fact_row("A", 2, title=None, brand=None)], ["C"], [["not_null title", "not_null brand"]]),
            ([fact_row("D", 3), *twice[:1]], ["B", "D"], [])]:
        publish(spark, spark.createDataFrame(rows, FACT_SCHEMA), f"{root}/fact", f"{root}/quarantine")
        assert sorted(r["id"] for r in read_fact(spark, f"{root}/fact").collect()) == passed
        assert [r["broken"] for r in spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{root}/quarantine").collect()] == failed
