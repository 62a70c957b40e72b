"""Row-level normalisation of a listing: id, dates, snapshot key, brand, gender and category."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from kicksnap.functions.variant import strict_json
from kicksnap.rules import INTENDED, Rules

KIDS_CATEGORIES = ("older-kids-shoes", "little-kids-shoes", "baby-toddlers-shoes")


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def trim_id(col="id") -> Column:
    """Strip leading and trailing U+0020 only; tabs and other white space stay."""
    return F.trim(_c(col))


def empty_to_null(col) -> Column:
    return F.nullif(_c(col), F.lit(""))


def snapshot_day(ts="loaded_at") -> Column:
    """Calendar date of a zone-less timestamp, read as wall clock."""
    return F.to_date(_c(ts))


def ymd_text(ts="loaded_at") -> Column:
    return F.date_format(_c(ts), "yyyyMMdd")


def date_key(year, month, day) -> Column:
    """year*10000 + month*100 + day; NULL if any part is NULL."""
    return _c(year) * 10000 + _c(month) * 100 + _c(day)


def snapshot_key(id_col, ymd) -> Column:
    """The id immediately followed by yyyyMMdd; NULL when either is NULL."""
    return F.concat(_c(id_col), _c(ymd))


def snapshot_key_parts(key="dwid") -> tuple[Column, Column]:
    """The ``id`` and ``day`` that a snapshot key is made of (years 0 to 9999); the day is NULL when it ends in no date."""
    key = _c(key)
    ymd = F.right(key, F.lit(8))
    parts = F.concat_ws("-", F.substring(ymd, 1, 4), F.substring(ymd, 5, 2), F.substring(ymd, 7, 2))
    day = F.when(ymd.rlike("^[0-9]{8}$"), parts.try_cast("date"))
    return F.left(key, F.length(key) - 8).alias("id"), day.alias("day")


def resolve_brand(url="url", brand_raw="brand", rules: Rules = INTENDED) -> Column:
    """Brand from known retailer URL fragments, first match wins; else the raw brand lower-cased
    with every space removed."""
    lowered = F.lower(_c(url))
    fallback = F.replace(F.lower(_c(brand_raw)), F.lit(" "), F.lit(""))
    patterns = rules.brand_url_patterns
    if not patterns:
        return fallback
    first_pattern, first_brand = patterns[0]
    chain = F.when(lowered.contains(first_pattern), F.lit(first_brand))
    chain = reduce(lambda acc, pb: acc.when(lowered.contains(pb[0]), F.lit(pb[1])), patterns[1:], chain)
    return chain.otherwise(fallback)


def parse_gender(gender_raw="gender") -> Column:
    """A strict JSON array gives its elements as text; any other non-NULL text a one-element list."""
    g = _c(gender_raw)
    # Only text that can be a JSON array is parsed; plain words skip the parser entirely.
    maybe_array = F.when(g.rlike(r"^\s*\["), strict_json(g))
    as_array = F.try_variant_get(maybe_array, "$", "array<string>")
    return F.coalesce(as_array, F.when(g.isNotNull(), F.array(g)))


def collapse_gender(arr) -> Column:
    """Two or more entries give 'unisex', one gives it lower-cased, none gives NULL."""
    a = _c(arr)
    return F.when(F.size(a) >= 2, F.lit("unisex")).when(F.size(a) == 1, F.lower(F.get(a, 0)))


def shoe_category(age_group="age_group", gender_norm="gender_norm") -> Column:
    """Age group first (case ignored), then gender."""
    age = F.lower(_c(age_group))
    return (
        F.when(age.startswith("older"), F.lit("older-kids-shoes"))
        .when(age.startswith("little"), F.lit("little-kids-shoes"))
        .when(age.contains("baby") | age.contains("toddl"), F.lit("baby-toddlers-shoes"))
        .when(_c(gender_norm) == "women", F.lit("women-shoes"))
        .otherwise(F.lit("men-shoes"))
    )


def size_group(gender_norm="gender_norm", category="category") -> Column:
    """Chart group: gender 'women' first, then the kids' categories, else 'men'."""
    return (
        F.when(_c(gender_norm) == "women", F.lit("women"))
        .when(_c(category).isin(*KIDS_CATEGORIES), F.lit("kids"))
        .otherwise(F.lit("men"))
    )


def fill_gender(gender_norm="gender_norm", category="category") -> Column:
    """Keep a known gender; otherwise infer it from the category."""
    inferred = (
        F.when(_c(category) == "women-shoes", F.lit("women"))
        .when(_c(category).isin(*KIDS_CATEGORIES), F.lit("kids"))
        .otherwise(F.lit("unisex"))
    )
    return F.coalesce(_c(gender_norm), inferred)
