"""Checks kept by day against checks of the whole table."""

from pyspark.sql import functions as F

from kicksnap.operators import day_checks
from kicksnap.operators.quality import quality_report
from kicksnap.plans.table_queries import facts, staged
from kicksnap.session import new_work_dir
from kicksnap.sources.sinks import write_full, write_touched_partitions
from kicksnap.sources.tables import read_fact, read_staging


def test_equals_the_full_report(spark, odd, monkeypatch):
    root, read_days = new_work_dir(spark, "test-checks"), []
    monkeypatch.setattr(day_checks, "check_days", lambda table, columns, real=day_checks.check_days: read_days.append(
        table.select("year", "month", "day").distinct().count()) or real(table, columns))
    write_full(staged(spark, odd), f"{root}/staging")
    write_full(facts(spark, odd), f"{root}/fact")

    def check():
        read_days.clear()
        tables = read_staging(spark, f"{root}/staging"), read_fact(spark, f"{root}/fact")
        got = day_checks.stored_quality_report(*tables, f"{root}/checks")
        want = quality_report(*tables)
        assert got.columns == want.columns
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
        return {r["model"]: r["failures"] for r in want.where("test = 'unique'").collect()}, list(read_days)

    before, read = check()
    assert len(read) == 2 and min(read) > 3
    assert check() == (before, [])
    # one day gets keys that stand in other days, one of them twice, and one key that is new but not its own
    rows = facts(spark, odd).where("dwid is not null and year is not null and month is not null and day is not null")
    unique = [r["dwid"] for r in rows.groupBy("dwid").count().where("count = 1").orderBy("dwid").limit(3).collect()]
    moved = rows.where(F.col("dwid").isin(unique)).drop("year", "month", "day").selectExpr("*", "1999 year", "1 month", "1 day")
    moved = moved.union(moved.where(F.col("dwid") == unique[0])).union(moved.where(F.col("dwid") == unique[1]).withColumn("dwid", F.lit("new20240101")))
    write_touched_partitions(moved, f"{root}/fact")
    after, read = check()
    assert after == {"staging": before["staging"], "fact": before["fact"] + 3} and read == [1]
