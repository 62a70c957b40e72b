"""Helpers for joins and running totals."""

from kicksnap.llm.work import running_total, with_partner


def test_rows_with_a_partner_all_stay(spark):
    rows = spark.range(20_000).selectExpr("id", "nullif(id % 7, 0) as part", "'x' as text")
    others = spark.range(0, 20_000, 50).selectExpr("id", "nullif(id % 7, 0) as part", "1 as other")
    kept = {r.id for r in with_partner(rows, others, ["id", "part"]).collect()}
    assert set(range(0, 20_000, 50)) <= kept and len(kept) < 420
    assert with_partner(rows, others.limit(0), ["id", "part"]).count() == 0


def test_running_total(spark):
    rows = spark.range(3000).selectExpr("id", "if(id < 2000, null, id % 3) as part", "id % 5 as n")
    got = {}
    for r in running_total(rows, ["part"], ["id"], "n", "before", buckets=16).collect():
        got.setdefault(r.part, []).append((r.before, r.n))
    for part in got.values():
        total = 0
        for before, n in sorted(part):
            assert before == total
            total += n
