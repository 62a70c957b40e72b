"""Merges that stop at any point, and two writers at once (rows are made up)."""

import time

import pytest

from kicksnap.plans import daily_run as R
from kicksnap.session import new_work_dir
from kicksnap.sources import locks, merges
from kicksnap.sources.folders import create_file, file_names
from kicksnap.sources.loads import finish_load, start_load
from kicksnap.sources.sinks import write_full
from kicksnap.sources.tables import read_fact
from kicksnap.schemas import FACT_SCHEMA
from tests.rows import chart_df, scrape, scrapes_df


class Stopped(Exception):
    pass


def fact_row(id_, day, price):
    return ("nike", f"{id_}2024010{day}", 2024, 1, day, id_, "t", "s", "u", None, price, 1.0, "men", "adult", "{}")


def state(spark, path):
    """Prices by id, for each day."""
    out = {}
    for r in read_fact(spark, path).collect():
        out.setdefault(r["day"], {})[r["id"]] = r["price_sale"]
    return out


OLD = {1: {"A": 1.0, "only in fact": 1.0}, 2: {"A": 1.0, "only in fact": 1.0}, 3: {"moves": 1.0}}
NEW = {1: {"A": 2.0, "only in fact": 1.0, "moves": 2.0}, 2: {"A": 2.0, "only in fact": 1.0}}


@pytest.mark.parametrize("stop", ["publish", "replace", "between days", "clear", "end"])
def test_a_stopped_merge_loses_nothing(spark, monkeypatch, stop):
    path = new_work_dir(spark, "test-crash")
    write_full(spark.createDataFrame([fact_row(i, d, p) for d, rows in OLD.items() for i, p in rows.items()], FACT_SCHEMA), path)
    batch = [fact_row("A", 1, 2.0), fact_row("A", 2, 2.0), ("nike", "moves20240103", 2024, 1, 1, *fact_row("moves", 1, 2.0)[5:])]
    batch = spark.createDataFrame(batch, FACT_SCHEMA)

    def fail(*args, **kwargs):
        raise Stopped

    clear = merges.clear_partition

    def one_day_only(rows, table):
        """Stops when the first day has lost its old rows and the second is untouched."""
        clear(spark, table, rows.schema, (2024, 1, 1))
        raise Stopped

    with monkeypatch.context() as patch:
        if stop == "publish":
            patch.setattr(merges, "create_file", fail)
        elif stop == "end":
            patch.setattr(merges, "create_file", lambda s, path, text="": fail() if path.endswith(".placed") else create_file(s, path, text))
        else:
            name = "clear_partition" if stop == "clear" else "write_touched_partitions"
            patch.setattr(merges, name, one_day_only if stop == "between days" else fail)
        with pytest.raises(Stopped):
            R.merge_into_fact(spark, batch, path)
    assert state(spark, path) == (OLD if stop == "publish" else NEW)
    again = batch if stop == "publish" else spark.createDataFrame([fact_row("B", 4, 5.0)], FACT_SCHEMA)
    R.merge_into_fact(spark, again, path)
    assert state(spark, path) == (NEW if stop == "publish" else {**NEW, 4: {"B": 5.0}})
    # everything is in place: the partitions themselves hold it, without the merges
    assert spark.read.schema(FACT_SCHEMA).parquet(path).count() == sum(map(len, state(spark, path).values()))


def test_a_second_writer_is_told(spark):
    root = new_work_dir(spark, "test-lock")
    raw, chart = scrapes_df(spark, [scrape("A", "2024-01-01 10:00:00")]), chart_df(spark)
    with locks.sole_writer(spark, root):
        with pytest.raises(locks.TablesBusyError, match="being written by .* until"):
            R.daily_run(spark, raw, chart, root)
    R.daily_run(spark, raw, chart, root)
    R.daily_run(spark, raw, chart, root)
    create_file(spark, f"{root}/_writers/9")
    with pytest.raises(locks.TablesBusyError, match="unnamed"):
        R.load_late_rows(spark, raw, chart, root)


def test_an_expired_writer_is_followed(spark):
    root = new_work_dir(spark, "test-expired")
    with pytest.raises(locks.TablesBusyError, match="taken over"):
        with locks.sole_writer(spark, root, hours=0) as slow:
            slow.check()
            time.sleep(0.01)
            with locks.sole_writer(spark, root) as next_one:
                next_one.check()
            slow.check()


def test_only_one_of_two_gets_a_number(spark, monkeypatch):
    root = new_work_dir(spark, "test-race")
    create_file(spark, f"{root}/_writers/1")
    monkeypatch.setattr(locks, "_last_number", lambda *_: 0)
    with pytest.raises(locks.TablesBusyError, match="just begun"):
        with locks.sole_writer(spark, root):
            pass


def test_a_load_finishes_only_what_it_covers(spark):
    table = new_work_dir(spark, "test-records")
    left = start_load(spark, table, 20240105)
    own = start_load(spark, table, 20240110)
    other = start_load(spark, table, 20240103)
    assert (left.mark, own.mark, other.mark) == (20240105, 20240105, 20240103)
    finish_load(spark, table, own)
    assert start_load(spark, table, 20240120).mark == 20240103
    assert sum(n.endswith(".finished") for n in file_names(spark, f"{table}/_loads")) == 2
