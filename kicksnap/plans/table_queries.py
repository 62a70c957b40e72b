"""Named queries over staging and fact tables: dedup, fact build, marks, merges, checks, exports
and the scheduled runs.  Jobs that must write do so below the shared work folder of the session
and return what they read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kicksnap.functions import normalize as N
from kicksnap.operators import dedup as D
from kicksnap.operators import export as E
from kicksnap.operators import incremental as I
from kicksnap.operators import listing as L
from kicksnap.operators import quality as Q
from kicksnap.plans import daily_run as R
from kicksnap.plans.fact import daily_fact as _daily_fact
from kicksnap.plans.listing_queries import raw_scan, scrapes
from kicksnap.plans.size_queries import chart
from kicksnap.plans.staging import only_new_days as _only_new_days
from kicksnap.plans.staging import product_days, stage_listings as _stage_listings
from kicksnap.rules import AS_WRITTEN, INTENDED
from kicksnap.schemas import FACT_COLUMNS, PARTITION_COLUMNS
from kicksnap.session import new_work_dir
from kicksnap.sources import sinks
from kicksnap.sources import tables as T


def staged(spark: SparkSession, folder: str) -> DataFrame:
    return T.read_staging(spark, T.table_path(folder, "staged_history"))


def facts(spark: SparkSession, folder: str) -> DataFrame:
    return T.read_fact(spark, T.table_path(folder, "fact_history"))


def export_calls(spark: SparkSession, folder: str) -> DataFrame:
    return T.read_export_calls(spark, T.table_path(folder, "export_calls"))


# staging build -----------------------------------------------------------------------------

def stage_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Staging over all history (first build)."""
    return _stage_listings(raw_scan(spark, folder), chart(spark, folder), INTENDED)


def stage_new_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days after staging's mark, staged and merged into staging on dwid (the new staging)."""
    target = staged(spark, folder)
    batch = _stage_listings(raw_scan(spark, folder), chart(spark, folder), INTENDED, mark=I.mark_value(target))
    return I.merge_upsert(target, sinks.materialize(spark, batch, "staging-batch"), ["dwid"])


def stage_listings_as_written(spark: SparkSession, folder: str) -> DataFrame:
    """The as-written build: sizes under the as-written rules and a merge on (brand, id).

    A backlog of several new days holds several rows per (brand, id), which one merge cannot
    take, so the batch is first reduced to each product's latest day."""
    target = staged(spark, folder)
    batch = _stage_listings(raw_scan(spark, folder), chart(spark, folder), AS_WRITTEN, mark=I.mark_value(target))
    return I.merge_current(target, sinks.materialize(spark, D.latest_product_state(batch), "staging-batch"))


def dedup_staging(spark: SparkSession, folder: str) -> DataFrame:
    return D.dedup_staging(staged(spark, folder))


def latest_product_state(spark: SparkSession, folder: str) -> DataFrame:
    return D.latest_product_state(staged(spark, folder))


# fact ---------------------------------------------------------------------------------------

def project_fact(spark: SparkSession, folder: str) -> DataFrame:
    return L.project_fact(staged(spark, folder))


def slice_day(spark: SparkSession, folder: str, year=2024, month=1, day=31, incremental=True) -> DataFrame:
    return L.slice_day(staged(spark, folder), year, month, day, incremental)


def dedup_fact(spark: SparkSession, folder: str) -> DataFrame:
    return D.dedup_fact(facts(spark, folder))


def daily_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The fact built from staging, written partitioned by day and read back."""
    out = new_work_dir(spark, "daily_fact")
    sinks.write_full(_daily_fact(staged(spark, folder)), out, PARTITION_COLUMNS)
    return T.read_fact(spark, out)


def write_full(spark: SparkSession, folder: str) -> DataFrame:
    """The fact written in full twice over the same target (the second replaces the first)."""
    out = new_work_dir(spark, "write_full")
    fact = facts(spark, folder)
    sinks.write_full(fact, out, PARTITION_COLUMNS)
    sinks.write_full(fact, out, PARTITION_COLUMNS)
    return T.read_fact(spark, out)


def _working_fact(spark: SparkSession, folder: str) -> str:
    """A writable copy of the stored fact, partitioned by day, for jobs that merge into it."""
    path = new_work_dir(spark, "fact")
    sinks.write_full(facts(spark, folder), path, PARTITION_COLUMNS)
    return path


def fact_backfill_day(spark: SparkSession, folder: str, year=2024, month=2, day=14) -> DataFrame:
    """Merge one day of staging into the fact on (id, dwid), rewriting only that day."""
    path = _working_fact(spark, folder)
    source = R.fact_source(staged(spark, folder), None, year, month, day)
    R.merge_into_fact(spark, source, path)
    return T.read_fact(spark, path)


def fact_merge_all_days(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all of staging into the fact on (id, dwid) (no complete date given)."""
    path = _working_fact(spark, folder)
    R.merge_into_fact(spark, R.fact_source(staged(spark, folder), None), path)
    return T.read_fact(spark, path)


def restart_after_failure(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the fact up to date from stored staging, from the fact's own mark on."""
    path = _working_fact(spark, folder)
    R.bring_fact_up_to_date(spark, staged(spark, folder), path)
    return T.read_fact(spark, path)


# marks and new days -------------------------------------------------------------------------

def high_water_mark(spark: SparkSession, folder: str) -> DataFrame:
    return I.high_water_mark(staged(spark, folder))


def only_new_days(spark: SparkSession, folder: str) -> DataFrame:
    return _only_new_days(scrapes(spark, folder), I.mark_value(staged(spark, folder)))


def _priced(days: DataFrame) -> DataFrame:
    return L.filter_priced(days)


def mark_after_full_build(spark: SparkSession, folder: str) -> DataFrame:
    """The mark a full build leaves: the latest priced product-day."""
    days = _priced(product_days(scrapes(spark, folder)))
    return I.high_water_mark(days.select("year", "month", F.col("day_of_month").alias("day")))


def new_product_day_keys(spark: SparkSession, folder: str) -> DataFrame:
    mark = I.mark_value(staged(spark, folder))
    days = _priced(product_days(_only_new_days(scrapes(spark, folder), mark)))
    return days.select("id", "year", "month", F.col("day_of_month").alias("day"), "dwid")


def late_rows_dropped(spark: SparkSession, folder: str) -> DataFrame:
    """Priced product-days on or before staging's mark that staging lacks, with scrape counts."""
    target = staged(spark, folder)
    mark = I.mark_value(target)
    # the latest scrape and the scrape count of each product-day come from one pass over the scrapes
    days = _priced(L.with_attributes(D.latest_per_day_with_counts(scrapes(spark, folder))))
    old = days.where(F.col("id").isNotNull() & (N.date_key("year", "month", "day_of_month") <= F.lit(mark)))
    missing = old.join(target.select("dwid").where(F.col("dwid").isNotNull()).distinct(), ["dwid"], "left_anti")
    return missing.select("id", "day", F.col("scrapes").cast("bigint").alias("scrapes"))


# quality ------------------------------------------------------------------------------------

def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return Q.check_not_null(staged(spark, folder), Q.STAGING_NOT_NULL)


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    return Q.check_unique(staged(spark, folder), "dwid")


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return Q.quality_report(staged(spark, folder), facts(spark, folder))


# exports ------------------------------------------------------------------------------------

def export_day(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve every request; write each exported call's day of the fact under y/m/d."""
    resolved = E.resolve_exports(export_calls(spark, folder))
    export_requests(spark, resolved, facts(spark, folder), new_work_dir(spark, "export"))
    return resolved


def export_requests(spark: SparkSession, resolved: DataFrame, fact: DataFrame, dest: str) -> list[str]:
    """One folder per distinct requested day; skipped calls are logged.  Returns the folders written.

    The fact is read once, however many days are asked for: their rows are first stored by day, and
    each folder is then written from its own day.  Only the distinct days reach the driver."""
    E.log_skipped(resolved)
    days = E.requested_days(resolved)
    chosen = new_work_dir(spark, "export-days")
    sinks.write_full(E.rows_of_requested_days(days, fact), chosen, PARTITION_COLUMNS)
    stored = T.read_fact(spark, chosen)
    written = []
    for r in days.toLocalIterator():
        y, m, d = r["y"], r["m"], r["d"]
        written.append(sinks.write_day_export(E.day_rows(stored, y, m, d), dest, y, m, d))
    return written


def export_day_rows(spark: SparkSession, folder: str, y="2024", m="02", d="09") -> DataFrame:
    """Write one day of the fact into dest/y/m/d twice (the second replaces the first), read it back."""
    dest = new_work_dir(spark, "export_day")
    fact = facts(spark, folder)
    for _ in range(2):
        path = sinks.write_day_export(E.day_rows(fact, y, m, d), dest, y, m, d)
    return spark.read.schema(fact.schema).parquet(path).select(*FACT_COLUMNS)


def export_all_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Every exported call with the fact rows of its day; each day also written under y/m/d."""
    resolved = E.resolve_exports(export_calls(spark, folder))
    fact = facts(spark, folder)
    export_requests(spark, resolved, fact, new_work_dir(spark, "export_all"))
    return E.rows_for_calls(resolved, fact)


# scheduled runs -----------------------------------------------------------------------------

def daily_run_full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild staging and the fact from all scrapes, write both, return the quality report."""
    root = new_work_dir(spark, "run")
    return R.daily_run(spark, raw_scan(spark, folder), chart(spark, folder), root, INTENDED, full_refresh=True)


def daily_run_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Start from the stored staging and fact, stage the new days, merge both, return the report."""
    root = new_work_dir(spark, "run")
    paths = R.TablePaths(root)
    sinks.write_full(staged(spark, folder), paths.staging, PARTITION_COLUMNS)
    sinks.write_full(facts(spark, folder), paths.fact, PARTITION_COLUMNS)
    return R.daily_run(spark, raw_scan(spark, folder), chart(spark, folder), root, INTENDED)


def load_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Load the product-days the incremental runs missed into copies of staging and the fact; the
    rows added."""
    root = new_work_dir(spark, "late")
    paths = R.TablePaths(root)
    sinks.write_full(staged(spark, folder), paths.staging, PARTITION_COLUMNS)
    sinks.write_full(facts(spark, folder), paths.fact, PARTITION_COLUMNS)
    return R.load_late_rows(spark, raw_scan(spark, folder), chart(spark, folder), root)


# Reference SQL (DuckDB) over the tables registered as views under their own names --------------

_STAGING_COLS = ("dwid, year, month, day, id, title, subtitle, url, image, price_sale, price_original, "
                 "gender, age_group, brand, extra")
_FACT_COLS = ("brand, dwid, year, month, day, id, title, subtitle, url, image, price_sale, price_original, "
              "gender, age_group, extra")


def _asc(cols: str) -> str:
    return ", ".join(f"{c.strip()} ASC NULLS FIRST" for c in cols.split(","))


_DATE_DESC = "year DESC NULLS FIRST, month DESC NULLS FIRST, day DESC NULLS FIRST"

STAGING_ONE_PER_DWID_SQL = f"""
SELECT {_STAGING_COLS} FROM staged_history
QUALIFY row_number() OVER (PARTITION BY dwid ORDER BY {_DATE_DESC},
  {_asc("id, title, subtitle, url, image, price_sale, price_original, gender, age_group, brand, extra")}) = 1"""

LATEST_STATE_PER_BRAND_AND_ID_SQL = f"""
SELECT {_STAGING_COLS} FROM staged_history
QUALIFY row_number() OVER (PARTITION BY brand, id ORDER BY {_DATE_DESC},
  {_asc("dwid, title, subtitle, url, image, price_sale, price_original, gender, age_group, extra")}) = 1"""

_FACT_DEDUP_ORDER = _asc("brand, year, month, day, title, subtitle, url, image, price_sale, price_original, "
                         "gender, age_group, extra")


def _one_per_fact_key(table: str, where: str = "") -> str:
    return f"""SELECT {_FACT_COLS} FROM {table} {where}
QUALIFY row_number() OVER (PARTITION BY id, dwid ORDER BY {_FACT_DEDUP_ORDER}) = 1"""


FACT_ONE_PER_KEY_SQL = _one_per_fact_key("fact_history")
FACT_FROM_STAGING_SQL = _one_per_fact_key("staged_history")
FACT_PROJECTION_SQL = f"SELECT {_FACT_COLS} FROM staged_history"
STAGING_DAY_SLICE_SQL = f"SELECT {_STAGING_COLS} FROM staged_history WHERE year = 2024 AND month = 1 AND day = 31"
FACT_REWRITTEN_SQL = f"SELECT {_FACT_COLS} FROM fact_history"

STAGING_MARK_SQL = """
SELECT CAST(coalesce(max(year * 10000 + month * 100 + day), 0) AS INTEGER) AS mark FROM staged_history"""


def _fact_upsert(source: str) -> str:
    """Full outer join of the fact with a source of one row per key; the source row wins."""
    cols = [c.strip() for c in _FACT_COLS.split(",")]
    pick = ", ".join(f"CASE WHEN s.__hit THEN s.{c} ELSE t.{c} END AS {c}" for c in cols)
    return f"""WITH src AS ({source}),
s AS (SELECT *, TRUE AS __hit FROM src)
SELECT {pick}
FROM fact_history t FULL OUTER JOIN s ON t.id = s.id AND t.dwid = s.dwid"""


FACT_AFTER_DAY_BACKFILL_SQL = _fact_upsert(_one_per_fact_key("staged_history",
                                                             "WHERE year = 2024 AND month = 2 AND day = 14"))
FACT_AFTER_FULL_MERGE_SQL = _fact_upsert(_one_per_fact_key("staged_history"))
FACT_AFTER_RECOVERY_SQL = _fact_upsert(_one_per_fact_key(
    "staged_history",
    "WHERE year * 10000 + month * 100 + day >= "
    "(SELECT coalesce(max(year * 10000 + month * 100 + day), 0) FROM fact_history)"))

NULL_COUNTS_SQL = """
SELECT column_name, failures, failures = 0 AS passed FROM (
  UNPIVOT (SELECT count_if(dwid IS NULL) AS dwid, count_if(year IS NULL) AS year,
                  count_if(month IS NULL) AS month, count_if(day IS NULL) AS day, count_if(id IS NULL) AS id,
                  count_if(title IS NULL) AS title, count_if(url IS NULL) AS url,
                  count_if(price_sale IS NULL) AS price_sale, count_if(price_original IS NULL) AS price_original,
                  count_if(gender IS NULL) AS gender
           FROM staged_history)
  ON COLUMNS(*) INTO NAME column_name VALUE failures)"""

REPEATED_DWIDS_SQL = """
SELECT dwid, count(*) AS n FROM staged_history WHERE dwid IS NOT NULL GROUP BY dwid HAVING count(*) > 1"""


def _checks_sql(model: str, table: str, not_null: tuple[str, ...]) -> str:
    parts = [f"""SELECT '{model}' AS model, 'dwid' AS column_name, 'unique' AS test,
  (SELECT count(*) FROM (SELECT dwid FROM {table} WHERE dwid IS NOT NULL GROUP BY dwid HAVING count(*) > 1))
  AS failures"""]
    for c in not_null:
        parts.append(f"SELECT '{model}', '{c}', 'not_null', (SELECT count_if({c} IS NULL) FROM {table})")
    return "\nUNION ALL ".join(parts)


QUALITY_REPORT_SQL = f"""
SELECT model, column_name, test, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM (
{_checks_sql("staging", "staged_history", Q.STAGING_NOT_NULL)}
UNION ALL {_checks_sql("fact", "fact_history", Q.FACT_NOT_NULL)})"""

_RESOLVED_CALLS = """
resolved AS (
  SELECT call_id, coalesce(export, FALSE) AS exported,
    coalesce(TRY_CAST(coalesce(year, CAST(year(run_ts) AS VARCHAR)) AS INTEGER), 0) AS yn,
    coalesce(TRY_CAST(coalesce(month, CAST(month(run_ts) AS VARCHAR)) AS INTEGER), 0) AS mn,
    coalesce(TRY_CAST(coalesce(day, CAST(day(run_ts) AS VARCHAR)) AS INTEGER), 0) AS dn
  FROM export_calls
)"""

RESOLVED_EXPORT_CALLS_SQL = f"""WITH {_RESOLVED_CALLS}
SELECT call_id, exported,
  CASE WHEN exported THEN lpad(CAST(yn AS VARCHAR), CAST(greatest(4, length(CAST(yn AS VARCHAR))) AS INTEGER), '0') END AS y,
  CASE WHEN exported THEN lpad(CAST(mn AS VARCHAR), CAST(greatest(2, length(CAST(mn AS VARCHAR))) AS INTEGER), '0') END AS m,
  CASE WHEN exported THEN lpad(CAST(dn AS VARCHAR), CAST(greatest(2, length(CAST(dn AS VARCHAR))) AS INTEGER), '0') END AS d
FROM resolved"""

EXPORTED_DAY_ROWS_SQL = f"SELECT {_FACT_COLS} FROM fact_history WHERE year = 2024 AND month = 2 AND day = 9"

ROWS_PER_EXPORT_CALL_SQL = f"""WITH {_RESOLVED_CALLS}
SELECT r.call_id, {", ".join("f." + c.strip() for c in _FACT_COLS.split(","))}
FROM resolved r JOIN fact_history f ON f.year = r.yn AND f.month = r.mn AND f.day = r.dn
WHERE r.exported"""

# The latest scrape per product-day and its date parts, for the mark and new-day queries.
_LATEST_DAYS = """
latest AS (
  SELECT trim(id, ' ') AS id, CAST(loaded_at AS DATE) AS d, price_original,
         row_number() OVER (PARTITION BY trim(id, ' '), CAST(loaded_at AS DATE)
           ORDER BY loaded_at DESC NULLS LAST, (url IS NULL) DESC, url DESC NULLS LAST,
                    title DESC NULLS LAST, subtitle DESC NULLS LAST, image DESC NULLS LAST,
                    price_sale DESC NULLS LAST, price_original DESC NULLS LAST, gender DESC NULLS LAST,
                    age_group DESC NULLS LAST, brand DESC NULLS LAST, extra DESC NULLS LAST) AS rn
  FROM shoe_scrapes
),
priced AS (
  SELECT id, d, CAST(strftime(d, '%Y%m%d') AS INTEGER) AS k FROM latest WHERE rn = 1 AND price_original <> 0
),
mark AS (SELECT coalesce(max(year * 10000 + month * 100 + day), 0) AS m FROM staged_history)"""

MARK_AFTER_FULL_BUILD_SQL = f"""WITH {_LATEST_DAYS}
SELECT CAST(coalesce(max(k), 0) AS INTEGER) AS mark FROM priced"""

NEW_PRODUCT_DAY_KEYS_SQL = f"""WITH {_LATEST_DAYS}
SELECT id, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
       id || strftime(d, '%Y%m%d') AS dwid
FROM priced WHERE k > (SELECT m FROM mark)"""

LATE_PRODUCT_DAYS_SQL = f"""WITH {_LATEST_DAYS}
SELECT p.id, p.d AS day,
  (SELECT count(*) FROM shoe_scrapes s WHERE trim(s.id, ' ') = p.id AND CAST(s.loaded_at AS DATE) = p.d) AS scrapes
FROM priced p
WHERE p.id IS NOT NULL AND p.k <= (SELECT m FROM mark)
  AND NOT EXISTS (SELECT 1 FROM staged_history h WHERE h.dwid = p.id || strftime(p.d, '%Y%m%d'))"""

NEW_DAY_SCRAPES_SQL = """
SELECT * FROM shoe_scrapes
WHERE CAST(strftime(loaded_at, '%Y%m%d') AS INTEGER)
      > (SELECT coalesce(max(year * 10000 + month * 100 + day), 0) FROM staged_history)"""
