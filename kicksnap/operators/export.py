"""Day exports: resolve export requests to a padded date and select that day's fact rows."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kicksnap.schemas import FACT_COLUMNS

log = logging.getLogger(__name__)


def _pad(number: Column, width: int) -> Column:
    as_text = F.abs(number).cast("string")
    padded = F.lpad(as_text, F.greatest(F.lit(width), F.length(as_text)), "0")
    return F.when(number < 0, F.concat(F.lit("-"), padded)).otherwise(padded)


def resolve_exports(calls: DataFrame) -> DataFrame:
    """(call_id, exported, y, m, d): each missing part defaults separately to the run start."""
    exported = F.coalesce(F.col("export"), F.lit(False))
    ts = F.col("run_ts")

    def part(given: str, default: Column, width: int) -> Column:
        # the part as typed, else the run's own; not an integer reads as 0; zero-padded
        text = F.coalesce(F.col(given), default.cast("string"))
        number = F.coalesce(text.try_cast("int"), F.lit(0))
        return F.when(exported, _pad(number, width))

    return calls.select(
        "call_id", exported.alias("exported"),
        part("year", F.year(ts), 4).alias("y"),
        part("month", F.month(ts), 2).alias("m"),
        part("day", F.dayofmonth(ts), 2).alias("d"),
    )


def day_rows(fact: DataFrame, y, m, d) -> DataFrame:
    """Fact rows of one day (NULL parts never match), in fact column order."""
    cond = (F.col("year") == int(y)) & (F.col("month") == int(m)) & (F.col("day") == int(d))
    return fact.where(cond).select(*FACT_COLUMNS)


def rows_for_calls(resolved: DataFrame, fact: DataFrame) -> DataFrame:
    """(call_id, fact columns...) for every exported call; two calls for one day both get its rows.

    No broadcast is forced: a request table under Spark's broadcast threshold is broadcast, so
    the fact is only scanned, and a larger one is joined by shuffle on the day."""
    calls = resolved.where("exported").select(
        "call_id", F.col("y").cast("int").alias("__y"), F.col("m").cast("int").alias("__m"),
        F.col("d").cast("int").alias("__d"))
    cond = (fact["year"] == calls["__y"]) & (fact["month"] == calls["__m"]) & (fact["day"] == calls["__d"])
    return fact.join(calls, cond, "inner").select("call_id", *FACT_COLUMNS)


def log_skipped(resolved: DataFrame) -> int:
    """Log every call whose export flag is not set; returns how many there were.

    The ids stream to the driver one partition at a time, so the request table is never held
    whole in driver memory."""
    n = 0
    for r in resolved.where(~F.col("exported")).select("call_id").toLocalIterator():
        log.info("export call %s skipped: export flag not set", r["call_id"])
        n += 1
    return n


def requested_days(resolved: DataFrame) -> DataFrame:
    """Distinct (y, m, d) of the exported calls, in date order: one row per requested day."""
    return resolved.where("exported").select("y", "m", "d").distinct().orderBy("y", "m", "d")


def rows_of_requested_days(days: DataFrame, fact: DataFrame) -> DataFrame:
    """Fact rows of any of the given (y, m, d), each row once."""
    asked = days.select(F.col("y").cast("int").alias("year"), F.col("m").cast("int").alias("month"),
                        F.col("d").cast("int").alias("day"))
    return fact.join(asked, ["year", "month", "day"], "left_semi").select(*FACT_COLUMNS)


def resolve_parts(run_ts: dt.datetime, year=None, month=None, day=None) -> tuple[str, str, str]:
    """Padded (y, m, d) of one export call: each missing part taken separately from the run start,
    text that is not an integer read as 0."""

    def number(given, default: int) -> int:
        if given is None:
            return default
        try:
            return int(str(given).strip())
        except ValueError:
            return 0

    def pad(n: int, width: int) -> str:
        return ("-" if n < 0 else "") + str(abs(n)).zfill(width)

    return (pad(number(year, run_ts.year), 4), pad(number(month, run_ts.month), 2),
            pad(number(day, run_ts.day), 2))


def export_day(fact: DataFrame, dest: str, run_ts: dt.datetime | None = None, export: bool = False,
               year=None, month=None, day=None, fmt: str = "parquet") -> str | None:
    """Write one day of the fact into ``dest/YYYY/MM/DD`` when ``export`` is set; otherwise log and
    do nothing.  Returns the folder written, or None."""
    from kicksnap.sources.sinks import write_day_export

    if not export:
        log.info("export skipped: export flag not set")
        return None
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    y, m, d = resolve_parts(run_ts, year, month, day)
    return write_day_export(day_rows(fact, y, m, d), dest, y, m, d, fmt)
