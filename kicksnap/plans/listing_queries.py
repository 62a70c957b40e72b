"""Named queries over the landing table: per-scrape normalisation, JSON and size-label steps.

Each function takes (spark, folder) where ``folder`` holds the tables as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kicksnap.functions import normalize as N
from kicksnap.functions import sizes as S
from kicksnap.functions import variant as V
from kicksnap.operators import listing as L
from kicksnap.operators.dedup import latest_per_day as _latest_per_day
from kicksnap.rules import AS_WRITTEN, INTENDED, Rules
from kicksnap.sources import tables as T


def scrapes(spark: SparkSession, folder: str) -> DataFrame:
    return T.ingest_raw_scrapes(spark, T.table_path(folder, "shoe_scrapes"))


def raw_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The landing table under the stable view name that staging reads."""
    return T.raw_scan(spark, T.table_path(folder, "shoe_scrapes"))


def ingest_raw_scrapes(spark: SparkSession, folder: str) -> DataFrame:
    """Every landing row and column, read under the declared schema and exposed as the raw view."""
    return raw_scan(spark, folder)


def clean_listing(spark: SparkSession, folder: str) -> DataFrame:
    return L.clean_listing(scrapes(spark, folder))


def date_parts(spark: SparkSession, folder: str) -> DataFrame:
    return L.date_parts(scrapes(spark, folder)).select("loaded_at", "ymd", "year", "month", "day", "date_key")


def snapshot_key(spark: SparkSession, folder: str) -> DataFrame:
    df = scrapes(spark, folder)
    return df.select(N.trim_id("id").alias("id"), "loaded_at",
                     N.snapshot_key(N.trim_id("id"), N.ymd_text("loaded_at")).alias("dwid"))


def resolve_brand(spark: SparkSession, folder: str) -> DataFrame:
    return scrapes(spark, folder).select("url", "brand", N.resolve_brand("url", "brand").alias("brand_norm"))


def parse_gender(spark: SparkSession, folder: str) -> DataFrame:
    return scrapes(spark, folder).select("gender", N.parse_gender("gender").alias("gender_arr"))


def _with_gender(df: DataFrame) -> DataFrame:
    return df.withColumn("gender_arr", N.parse_gender("gender")).withColumn(
        "gender_norm", N.collapse_gender("gender_arr"))


def collapse_gender(spark: SparkSession, folder: str) -> DataFrame:
    return _with_gender(scrapes(spark, folder)).select("gender", "gender_norm")


def _categorised(spark: SparkSession, folder: str) -> DataFrame:
    df = _with_gender(scrapes(spark, folder))
    return df.withColumn("category", N.shoe_category("age_group", "gender_norm"))


def shoe_category(spark: SparkSession, folder: str) -> DataFrame:
    return _categorised(spark, folder).select("age_group", "gender", "category")


def size_group(spark: SparkSession, folder: str) -> DataFrame:
    return _categorised(spark, folder).select("age_group", "gender", N.size_group().alias("grp"))


def fill_gender(spark: SparkSession, folder: str) -> DataFrame:
    return _categorised(spark, folder).select("age_group", "gender", N.fill_gender().alias("gender_final"))


def filter_priced(spark: SparkSession, folder: str) -> DataFrame:
    return L.filter_priced(scrapes(spark, folder))


def parse_extra(spark: SparkSession, folder: str) -> DataFrame:
    df = scrapes(spark, folder).withColumn("v", V.parse_extra("extra"))
    return df.select("extra", V.strict_json("extra").isNotNull().alias("parsed"),
                     V.json_kind("v").alias("kind"), V.object_keys("v").alias("keys"))


def size_source(spark: SparkSession, folder: str) -> DataFrame:
    df = scrapes(spark, folder).withColumn("v", V.parse_extra("extra"))
    return df.select("extra", V.size_source("v").alias("source"),
                     F.size(V.size_entries("v")).cast("int").alias("n_entries"))


def scrape_entries(spark: SparkSession, folder: str) -> DataFrame:
    """One row per size entry of every scrape: id, loaded_at, pos, entry (variant), label,
    brand (resolved) and grp (size group) of the scrape."""
    df = _with_gender(scrapes(spark, folder)).withColumns({
        "v": V.parse_extra("extra"),
        "brand_norm": N.resolve_brand("url", "brand"),
    })
    df = df.withColumn("grp", N.size_group("gender_norm", N.shoe_category("age_group", "gender_norm")))
    exploded = df.select("id", "loaded_at", F.col("brand_norm").alias("brand"), "grp",
                         F.posexplode(V.size_entries("v")).alias("pos", "entry"))
    return exploded.withColumn("label", V.size_label("entry"))


def explode_sizes(spark: SparkSession, folder: str) -> DataFrame:
    return scrape_entries(spark, folder).select("id", "loaded_at", F.col("pos").cast("int").alias("pos"),
                                                V.json_kind("entry").alias("entry_kind"))


def size_label(spark: SparkSession, folder: str) -> DataFrame:
    return scrape_entries(spark, folder).select("id", "loaded_at", F.col("pos").cast("int").alias("pos"), "label")


def distinct_labels(spark: SparkSession, folder: str) -> DataFrame:
    return scrape_entries(spark, folder).where(F.col("label").isNotNull()).select("label").distinct()


def kids_token(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_labels(spark, folder).select("label", S.kids_token("label").alias("kids_num"))


def unit_flags(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_labels(spark, folder).select("label", S.unit_flags("label").alias("f")).select("label", "f.*")


def size_number(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_labels(spark, folder).select("label", S.size_number("label").alias("num"))


def label_brand_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return scrape_entries(spark, folder).select("label", "brand").distinct()


def _analysed_pairs(spark: SparkSession, folder: str, rules: Rules) -> DataFrame:
    pairs = label_brand_pairs(spark, folder)
    return S.analyse_labels(pairs, "label", "brand", rules)


def size_system(spark: SparkSession, folder: str) -> DataFrame:
    return _analysed_pairs(spark, folder, INTENDED).select("label", "brand", F.col("a.system").alias("system"))


def size_system_as_written(spark: SparkSession, folder: str) -> DataFrame:
    return _analysed_pairs(spark, folder, AS_WRITTEN).select("label", "brand", F.col("a.system").alias("system"))


def size_operands(spark: SparkSession, folder: str) -> DataFrame:
    return _analysed_pairs(spark, folder, INTENDED).select("label", "brand", "a.ops.*")


def format_us_size(spark: SparkSession, folder: str) -> DataFrame:
    labels = distinct_labels(spark, folder).withColumns({
        "kids": S.kids_token("label"), "flags": S.unit_flags("label"), "num": S.size_number("label")})
    named = labels.where(F.col("kids").isNotNull() | F.col("flags.has_us"))
    return named.select("label", S.format_us_size("kids", "num").alias("us_size"))


def latest_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return _latest_per_day(scrapes(spark, folder))


def priced_product_days(spark: SparkSession, folder: str) -> DataFrame:
    latest = L.filter_priced(_latest_per_day(scrapes(spark, folder)))
    return latest.select("id", "day", "price_sale", "price_original")


def product_day_attributes(spark: SparkSession, folder: str) -> DataFrame:
    days = L.with_attributes(_latest_per_day(scrapes(spark, folder)))
    return days.select("dwid", "id", "year", "month", F.col("day_of_month").alias("day"), "url", "image",
                       F.col("brand_norm").alias("brand"), F.col("gender_final").alias("gender"),
                       "category", "grp")


def future_dated_scrapes(spark: SparkSession, folder: str, run_date: str = "2024-04-01") -> DataFrame:
    """Scrapes dated after the run date; each raises the staging mark up to its own day."""
    df = scrapes(spark, folder)
    next_day = F.date_add(F.lit(run_date).cast("date"), 1).cast("timestamp_ntz")
    return df.where(F.col("loaded_at") >= next_day).withColumn("blocked_until", N.snapshot_day("loaded_at"))


# Reference SQL (DuckDB) over the tables registered as views under their own names --------------

# Gender list, collapsed gender, category and size group of every scrape.
_GENDER_CTE = """
g AS (
  SELECT s.*,
    CASE WHEN s.gender IS NULL THEN NULL
         WHEN json_valid(s.gender) AND json_type(s.gender) = 'ARRAY'
           THEN CAST(json_extract_string(s.gender, '$[*]') AS VARCHAR[])
         ELSE [s.gender] END AS gender_arr
  FROM shoe_scrapes s
),
n AS (
  SELECT g.*,
    CASE WHEN len(gender_arr) >= 2 THEN 'unisex'
         WHEN len(gender_arr) = 1 THEN lower(gender_arr[1]) END AS gender_norm
  FROM g
),
c AS (
  SELECT n.*,
    CASE WHEN starts_with(lower(age_group), 'older') THEN 'older-kids-shoes'
         WHEN starts_with(lower(age_group), 'little') THEN 'little-kids-shoes'
         WHEN contains(lower(age_group), 'baby') OR contains(lower(age_group), 'toddl') THEN 'baby-toddlers-shoes'
         WHEN gender_norm = 'women' THEN 'women-shoes'
         ELSE 'men-shoes' END AS category
  FROM n
),
k AS (
  SELECT c.*,
    CASE WHEN gender_norm = 'women' THEN 'women'
         WHEN category IN ('older-kids-shoes', 'little-kids-shoes', 'baby-toddlers-shoes') THEN 'kids'
         ELSE 'men' END AS grp,
    coalesce(gender_norm,
      CASE WHEN category = 'women-shoes' THEN 'women'
           WHEN category IN ('older-kids-shoes', 'little-kids-shoes', 'baby-toddlers-shoes') THEN 'kids'
           ELSE 'unisex' END) AS gender_final
  FROM c
)"""

BRAND_CASE_SQL = """CASE
    WHEN contains(lower(url), '://www.nike.') THEN 'nike'
    WHEN contains(lower(url), '://www.adidas.') THEN 'adidas'
    WHEN contains(lower(url), '://atmos.ph/collections/new-balance/') THEN 'newbalance'
    WHEN contains(lower(url), '://worldbalance.') THEN 'worldbalance'
    WHEN contains(lower(url), '://www.asics.') THEN 'asics'
    WHEN contains(lower(url), '://www.hoka.') THEN 'hoka'
    ELSE replace(lower(brand), ' ', '') END"""

RAW_ROWS_SQL = """
SELECT id, title, subtitle, url, image, price_sale, price_original, gender, age_group, brand, extra, loaded_at
FROM shoe_scrapes"""

CLEANED_LISTINGS_SQL = """
SELECT trim(id, ' ') AS id, title, subtitle, url, nullif(image, '') AS image, price_sale, price_original,
       gender AS gender_raw, age_group, brand AS brand_raw, extra AS extra_raw, loaded_at
FROM shoe_scrapes"""

SCRAPE_DATE_PARTS_SQL = """
SELECT loaded_at, strftime(loaded_at, '%Y%m%d') AS ymd,
       CAST(year(loaded_at) AS INTEGER) AS year, CAST(month(loaded_at) AS INTEGER) AS month,
       CAST(day(loaded_at) AS INTEGER) AS day,
       CAST(year(loaded_at) * 10000 + month(loaded_at) * 100 + day(loaded_at) AS INTEGER) AS date_key
FROM shoe_scrapes"""

SNAPSHOT_KEYS_SQL = """
SELECT trim(id, ' ') AS id, loaded_at, trim(id, ' ') || strftime(loaded_at, '%Y%m%d') AS dwid
FROM shoe_scrapes"""

RESOLVED_BRANDS_SQL = f"""
SELECT url, brand, {BRAND_CASE_SQL} AS brand_norm
FROM shoe_scrapes"""

GENDER_LISTS_SQL = f"WITH {_GENDER_CTE} SELECT gender, gender_arr FROM g"
COLLAPSED_GENDERS_SQL = f"WITH {_GENDER_CTE} SELECT gender, gender_norm FROM n"
SHOE_CATEGORIES_SQL = f"WITH {_GENDER_CTE} SELECT age_group, gender, category FROM c"
SIZE_GROUPS_SQL = f"WITH {_GENDER_CTE} SELECT age_group, gender, grp FROM k"
FINAL_GENDERS_SQL = f"WITH {_GENDER_CTE} SELECT age_group, gender, gender_final FROM k"

PRICED_SCRAPES_SQL = RAW_ROWS_SQL + "\nWHERE price_original <> 0"

FUTURE_DATED_SCRAPES_SQL = RAW_ROWS_SQL.replace("loaded_at\nFROM", "loaded_at,\n  CAST(loaded_at AS DATE) AS blocked_until\nFROM") \
    + "\nWHERE CAST(loaded_at AS DATE) > DATE '2024-04-01'"

# Latest scrape per trimmed id and day, in the order of the streaming state's maximum.
_LATEST_CTE = """
ranked AS (
  SELECT trim(id, ' ') AS id, CAST(loaded_at AS DATE) AS day, title, subtitle, url, image, price_sale,
         price_original, gender, age_group, brand, extra, loaded_at,
         row_number() OVER (PARTITION BY trim(id, ' '), CAST(loaded_at AS DATE)
           ORDER BY loaded_at DESC NULLS LAST, (url IS NULL) DESC, url DESC NULLS LAST,
                    title DESC NULLS LAST, subtitle DESC NULLS LAST, image DESC NULLS LAST,
                    price_sale DESC NULLS LAST, price_original DESC NULLS LAST, gender DESC NULLS LAST,
                    age_group DESC NULLS LAST, brand DESC NULLS LAST, extra DESC NULLS LAST) AS rn
  FROM shoe_scrapes
),
latest AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1)"""

LATEST_SCRAPE_PER_DAY_SQL = f"WITH {_LATEST_CTE} SELECT * FROM latest"

PRICED_PRODUCT_DAYS_SQL = f"""WITH {_LATEST_CTE}
SELECT id, day, price_sale, price_original FROM latest WHERE price_original <> 0"""

PRODUCT_DAY_ATTRIBUTES_SQL = f"""WITH {_LATEST_CTE},
{_GENDER_CTE.replace("FROM shoe_scrapes s", "FROM latest s")}
SELECT id || strftime(day, '%Y%m%d') AS dwid, id, CAST(year(day) AS INTEGER) AS year,
       CAST(month(day) AS INTEGER) AS month, CAST(day(day) AS INTEGER) AS day, url,
       nullif(image, '') AS image, {BRAND_CASE_SQL} AS brand, gender_final AS gender, category, grp
FROM k"""

# Size entries of every scrape: container, entries with 0-based position, label, brand and group.
_ENTRIES_CTE = r"""
p AS (
  SELECT s.*, CASE WHEN json_valid(extra) THEN CAST(extra AS JSON) ELSE CAST('{}' AS JSON) END AS v
  FROM shoe_scrapes s
),
q AS (
  SELECT p.*,
    CASE WHEN json_type(v) = 'OBJECT' THEN json_extract(v, '$.sizes') END AS c_sizes,
    CASE WHEN json_type(v) = 'OBJECT' THEN json_extract(v, '$.variants') END AS c_variants,
    CASE WHEN json_type(v) = 'OBJECT' AND json_type(json_extract(v, '$.extra')) = 'VARCHAR'
              AND json_valid(json_extract_string(v, '$.extra'))
              AND json_type(CAST(json_extract_string(v, '$.extra') AS JSON)) = 'OBJECT'
         THEN json_extract(CAST(json_extract_string(v, '$.extra') AS JSON), '$.sizes') END AS c_nested
  FROM p
),
r AS (
  SELECT q.*,
    CASE WHEN c_sizes IS NOT NULL THEN 'sizes' WHEN c_variants IS NOT NULL THEN 'variants'
         WHEN c_nested IS NOT NULL THEN 'nested' ELSE 'none' END AS source,
    CASE WHEN json_type(coalesce(c_sizes, c_variants, c_nested)) = 'ARRAY'
           THEN json_extract(coalesce(c_sizes, c_variants, c_nested), '$[*]')
         WHEN json_type(coalesce(c_sizes, c_variants, c_nested)) = 'OBJECT'
           THEN json_extract(coalesce(c_sizes, c_variants, c_nested), '$.*')
         ELSE CAST([] AS JSON[]) END AS entries
  FROM q
),
x AS (
  SELECT id, loaded_at, url, brand AS brand_raw, gender, age_group,
         unnest(entries) AS entry, generate_subscripts(entries, 1) - 1 AS pos
  FROM r
),
y AS (
  SELECT x.*,
    coalesce(nullif(json_extract_string(entry, '$.label'), ''), nullif(json_extract_string(entry, '$.size'), ''),
             nullif(json_extract_string(entry, '$'), '')) AS label
  FROM x
)"""

_JSON_KIND = """CASE json_type({0}) WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
    WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END"""

PARSED_EXTRA_SQL = f"""WITH {_ENTRIES_CTE}
SELECT extra, coalesce(json_valid(extra), FALSE) AS parsed, {_JSON_KIND.format("v")} AS kind,
       CASE WHEN json_type(v) = 'OBJECT' THEN list_sort(json_keys(v)) ELSE CAST([] AS VARCHAR[]) END AS keys
FROM r"""

SIZE_CONTAINERS_SQL = f"""WITH {_ENTRIES_CTE}
SELECT extra, source, CAST(len(entries) AS INTEGER) AS n_entries FROM r"""

SIZE_ENTRIES_SQL = f"""WITH {_ENTRIES_CTE}
SELECT id, loaded_at, CAST(pos AS INTEGER) AS pos, {_JSON_KIND.format("entry")} AS entry_kind FROM y"""

SIZE_LABELS_SQL = f"""WITH {_ENTRIES_CTE}
SELECT id, loaded_at, CAST(pos AS INTEGER) AS pos, label FROM y"""

# Kids token, unit flags, number and system of (label, brand) pairs.
_ANALYSIS_CTE = r"""
a AS (
  SELECT pairs.*,
    nullif(regexp_extract(upper(trim(label, ' ')), '([0-9]+(\.[0-9])?)\s*[YC]([^\p{L}\p{Nd}_]|$)', 1), '') AS kids_num,
    contains(upper(label), 'US') AS has_us,
    contains(upper(label), 'UK') AS has_uk,
    contains(upper(label), 'EU') AS has_eu,
    contains(upper(label), 'CM') OR contains(upper(label), 'MONDO') OR contains(upper(label), 'JP') AS has_cm,
    TRY_CAST(nullif(regexp_extract(label, '([0-9]+(\.[0-9])?)', 1), '') AS DECIMAL(38,1)) AS num
  FROM pairs
),
sy AS (
  SELECT a.*,
    CASE WHEN kids_num IS NOT NULL THEN 'US' WHEN has_us THEN 'US' WHEN has_uk THEN 'UK'
         WHEN has_eu THEN 'EU' WHEN has_cm THEN 'CM'
         WHEN num IS NOT NULL AND brand IN ('asics', 'hoka') THEN 'UK'
         WHEN num BETWEEN 31 AND 52 THEN 'EU'
         WHEN num IS NOT NULL THEN 'NUM' END AS system
  FROM a
)"""


# Size group of the scrape an entry came from (gender first, then the kids' age groups).
ENTRY_GROUP_SQL = """CASE
    WHEN (CASE WHEN gender IS NULL THEN NULL
               WHEN json_valid(gender) AND json_type(gender) = 'ARRAY'
                 THEN (CASE WHEN json_array_length(gender) >= 2 THEN 'unisex'
                            WHEN json_array_length(gender) = 1 THEN lower(json_extract_string(gender, '$[0]')) END)
               ELSE lower(gender) END) = 'women' THEN 'women'
    WHEN starts_with(lower(age_group), 'older') OR starts_with(lower(age_group), 'little')
         OR contains(lower(age_group), 'baby') OR contains(lower(age_group), 'toddl') THEN 'kids'
    ELSE 'men' END"""


def _entries_with(select_pairs: str) -> str:
    """Entries (z: with brand and grp), the chosen distinct rows (pairs) and their analysis (a, sy)."""
    brand = BRAND_CASE_SQL.replace("brand)", "brand_raw)")
    return f"""WITH {_ENTRIES_CTE},
z AS (SELECT y.*, {brand} AS brand, {ENTRY_GROUP_SQL} AS grp FROM y),
pairs AS ({select_pairs}),
{_ANALYSIS_CTE}"""


_LABELS = "SELECT DISTINCT label, NULL AS brand FROM z WHERE label IS NOT NULL"
_PAIRS = "SELECT DISTINCT label, brand FROM z"

KIDS_TOKENS_SQL = _entries_with(_LABELS) + "\nSELECT label, kids_num FROM a"
UNIT_FLAGS_SQL = _entries_with(_LABELS) + "\nSELECT label, has_us, has_uk, has_eu, has_cm FROM a"
SIZE_NUMBERS_SQL = _entries_with(_LABELS) + "\nSELECT label, num FROM a"
SIZE_SYSTEMS_SQL = _entries_with(_PAIRS) + "\nSELECT label, brand, system FROM sy"
SIZE_OPERANDS_SQL = _entries_with(_PAIRS) + """
SELECT label, brand,
  CASE WHEN system = 'US' AND kids_num IS NULL THEN num END AS us_adult_num,
  CASE WHEN system = 'UK' THEN num END AS uk_num,
  CASE WHEN system = 'EU' THEN num END AS eu_num,
  CASE WHEN system = 'CM' THEN num END AS cm_num
FROM sy"""
US_LABEL_SIZES_SQL = _entries_with(_LABELS) + r"""
SELECT label, regexp_replace(CAST(CASE WHEN kids_num IS NULL THEN num ELSE CAST(kids_num AS DECIMAL(38,1)) END
                                  AS VARCHAR), '\.0$', '') AS us_size
FROM a WHERE kids_num IS NOT NULL OR has_us"""
