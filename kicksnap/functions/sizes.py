"""Size-label parsing and chart conversion as column expressions.

A label such as ``US 9``, ``UKM8``, ``EU 42``, ``27 CM``, ``3.5Y`` or a bare ``42.5`` is split
into a kids token, four unit flags and a number; a system is chosen; and the number is looked up
in the chart of the product's size group.  The chart arrives as a column of maps from numbers to US
sizes (``chart_lookup``), so a listing converts all its sizes inside its own row, with no explode,
regroup or shuffle, and no search through the chart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from kicksnap.functions.variant import size_label
from kicksnap.rules import INTENDED, Rules

# Digits with at most one decimal digit.  Without its backslash the point matches any character.
NUMBER_PATTERN = r"([0-9]+(\.[0-9])?)"
NUMBER_PATTERN_UNESCAPED = r"([0-9]+(.[0-9])?)"
# A youth or child US size such as 3.5Y or 12C; the Y or C must end the word.
KIDS_PATTERN = r"([0-9]+(\.[0-9])?)\s*[YC](?![\p{L}\p{Nd}_])"

# Unit words; the flags search for them, or under AS_WRITTEN compare the whole label with them.
US_UNITS = ("US",)
UK_UNITS = ("UK",)
EU_UNITS = ("EU", "EUR")
CM_UNITS = ("CM", "MONDO", "JP")

# Exact decimal type used when comparing a size number with chart values.
COMPARE_TYPE = "decimal(18,6)"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _extract(text: Column, pattern: str) -> Column:
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))


def kids_token(label, rules: Rules = INTENDED) -> Column:
    """Number of a kids' US size (text as written), or NULL."""
    if not rules.escaped_patterns:
        return F.lit(None).cast("string")
    return _extract(F.upper(F.trim(_c(label))), KIDS_PATTERN)


def _flag(upper_label: Column, units, rules: Rules) -> Column:
    if rules.flag_search:
        cond = upper_label.contains(units[0])
        for u in units[1:]:
            cond = cond | upper_label.contains(u)
        return F.coalesce(cond, F.lit(False))
    return F.coalesce(upper_label.isin(*units), F.lit(False))


def unit_flags(label, rules: Rules = INTENDED) -> Column:
    """struct<has_us, has_uk, has_eu, has_cm>."""
    up = F.upper(_c(label))
    return F.struct(
        _flag(up, US_UNITS, rules).alias("has_us"),
        _flag(up, UK_UNITS, rules).alias("has_uk"),
        _flag(up, EU_UNITS, rules).alias("has_eu"),
        _flag(up, CM_UNITS, rules).alias("has_cm"),
    )


def _number_pattern(rules: Rules) -> str:
    return NUMBER_PATTERN if rules.escaped_patterns else NUMBER_PATTERN_UNESCAPED


def size_number(label, rules: Rules = INTENDED) -> Column:
    """First number of the label as decimal(38, scale); NULL when absent or unreadable."""
    return _extract(_c(label), _number_pattern(rules)).try_cast(f"decimal(38,{rules.size_scale})")


def size_system(kids, flags, num, brand, rules: Rules = INTENDED) -> Column:
    """'US', 'UK', 'EU', 'CM', 'NUM' or NULL; the first rule that applies wins."""
    flags = _c(flags)
    num = _c(num)
    lo, hi = rules.eu_range
    return (
        F.when(_c(kids).isNotNull(), F.lit("US"))
        .when(flags["has_us"], F.lit("US"))
        .when(flags["has_uk"], F.lit("UK"))
        .when(flags["has_eu"], F.lit("EU"))
        .when(flags["has_cm"], F.lit("CM"))
        .when(num.isNotNull() & _c(brand).isin(*rules.uk_sized_brands), F.lit("UK"))
        .when(num.between(lo, hi), F.lit("EU"))
        .when(num.isNotNull(), F.lit("NUM"))
    )


def size_operands(system, kids, flags, num, rules: Rules = INTENDED) -> Column:
    """struct<us_adult_num, uk_num, eu_num, cm_num>: the number copied where its system compares it.

    Under AS_WRITTEN the UK and EU operands follow the explicit unit flags only, so guesses made
    from the brand or the EU range never reach the chart."""
    system, flags, num = _c(system), _c(flags), _c(num)
    if rules.operand_follows_system:
        uk_on, eu_on, cm_on = system == "UK", system == "EU", system == "CM"
    else:
        uk_on, eu_on, cm_on = flags["has_uk"], flags["has_eu"], flags["has_cm"]
    return F.struct(
        F.when((system == "US") & _c(kids).isNull(), num).alias("us_adult_num"),
        F.when(uk_on, num).alias("uk_num"),
        F.when(eu_on, num).alias("eu_num"),
        F.when(cm_on, num).alias("cm_num"),
    )


def render_us(num) -> Column:
    """A US size number as text without a trailing '.0'."""
    return F.regexp_replace(_c(num).cast("string"), r"\.0$", "")


def format_us_size(kids, num, rules: Rules = INTENDED) -> Column:
    """US size named by the label: the adult number unless a kids token is present."""
    kids_num = _c(kids).try_cast(f"decimal(38,{rules.size_scale})")
    return render_us(F.coalesce(F.when(_c(kids).isNull(), _c(num)), kids_num))


def chart_us_size(us_text, rules: Rules = INTENDED) -> Column:
    """First number of a chart US label (e.g. '3.5Y' -> '3.5', '9.0' -> '9'), rendered."""
    return render_us(size_number(us_text, rules))


def parse_label(label, brand, rules: Rules = INTENDED) -> Column:
    """struct with label, kids_num, flags, num and brand of one size label."""
    label = _c(label)
    return F.struct(label.alias("label"), kids_token(label, rules).alias("kids_num"),
                    unit_flags(label, rules).alias("flags"), size_number(label, rules).alias("num"),
                    _c(brand).alias("brand"))


def with_system(parsed, rules: Rules = INTENDED) -> Column:
    """Add the chosen ``system`` to a parsed label (pass a column or lambda variable)."""
    p = _c(parsed)
    return p.withField("system", size_system(p["kids_num"], p["flags"], p["num"], p["brand"], rules))


def with_operands(parsed, rules: Rules = INTENDED) -> Column:
    """Add the ``ops`` struct to a parsed label that already has its system."""
    p = _c(parsed)
    return p.withField("ops", size_operands(p["system"], p["kids_num"], p["flags"], p["num"], rules))


def analyse_labels(df, label: str, brand: str, rules: Rules = INTENDED, out: str = "a"):
    """DataFrame step: add the analysed label struct ``out``, one stage per projection so no
    stage is evaluated twice."""
    df = df.withColumn(out, parse_label(label, brand, rules))
    df = df.withColumn(out, with_system(out, rules))
    return df.withColumn(out, with_operands(out, rules))


def _band(chart_row: Column, value: Column, rules: Rules) -> Column:
    if rules.exact_cm_band:
        tol = F.lit(rules.cm_tolerance).cast(COMPARE_TYPE)
        return F.abs(chart_row["cm_d"] - value.try_cast(COMPARE_TYPE)) <= tol
    return F.abs(chart_row["cm"] - value.cast("double")) <= F.lit(rules.cm_tolerance)


def _eq(chart_value: Column, value: Column) -> Column:
    return chart_value == value.try_cast(COMPARE_TYPE)


def _band_numbers(chart: Column, rules: Rules) -> Column:
    """Every number of one decimal place that could lie within the tolerance of a chart row's centimetres."""
    reach = rules.cm_tolerance + 0.1

    def near(r: Column) -> Column:
        tenths = F.sequence(F.floor((r["cm"] - reach) * 10), F.ceil((r["cm"] + reach) * 10))
        return F.when(r["cm"].isNotNull(), F.transform(tenths, lambda t: (t / 10).try_cast(COMPARE_TYPE)))

    return F.flatten(F.filter(F.transform(chart, near), lambda numbers: numbers.isNotNull()))


def chart_lookup(chart, rules: Rules = INTENDED) -> Column:
    """struct<UK, EU, CM, NUM> of map<number, array<struct<us, matched_as, size>>> for one group's chart rows.

    UK and EU hold the rows of equal value.  CM enters each row under every tenth within the tolerance.
    NUM is for bare numbers where every match counts; where the first system wins, it is NULL.
    ``size`` is the US size as text.  Made once per group, for labels with one decimal place at most.
    """
    chart = _c(chart)
    uk, eu = (lambda r, n: _eq(r["uk_d"], n)), (lambda r, n: _eq(r["eu_d"], n))
    cm = lambda r, n: _band(r, n, rules)
    any_of = lambda r, n: F.greatest(*(F.coalesce(hit(r, n), F.lit(False)) for hit in (eu, uk, cm)))

    def lookup(numbers: Column, hit: Callable[[Column, Column], Column], tag: str) -> Column:
        known = F.array_distinct(F.filter(numbers, lambda n: n.isNotNull()))
        rows = F.transform(known, lambda n: F.transform(
            F.filter(chart, lambda r: hit(r, n)), lambda r: F.struct(r["us"].alias("us"), F.lit(tag).alias("matched_as"), r["size"].alias("size"))))
        return F.map_from_arrays(known, rows)

    uk_numbers, eu_numbers, cm_numbers = chart["uk_d"], chart["eu_d"], _band_numbers(chart, rules)
    by_system = lookup(uk_numbers, uk, "UK"), lookup(eu_numbers, eu, "EU"), lookup(cm_numbers, cm, "CM")
    bare = F.lit(None) if rules.first_system_wins else lookup(F.concat(uk_numbers, eu_numbers, cm_numbers), any_of, "NUM")
    return F.struct(*(c.alias(name) for c, name in zip((*by_system, bare), ("UK", "EU", "CM", "NUM"))))


def chart_matches(analysed, lookup, rules: Rules = INTENDED) -> Column:
    """array<struct<us, matched_as, size>> of the chart rows that the size matches, from ``chart_lookup``.

    A bare number tries EU, then UK, then CM and keeps the first system with a match (all matches
    under AS_WRITTEN)."""
    a, lookup = _c(analysed), _c(lookup)
    system, ops, number = a["system"], a["ops"], a["num"].try_cast(COMPARE_TYPE)
    bare = F.coalesce(*(lookup[s][number] for s in ("EU", "UK", "CM"))) if rules.first_system_wins else lookup["NUM"][number]
    return F.coalesce(
        F.when(system == "UK", lookup["UK"][ops["uk_num"].try_cast(COMPARE_TYPE)])
        .when(system == "EU", lookup["EU"][ops["eu_num"].try_cast(COMPARE_TYPE)])
        .when(system == "CM", lookup["CM"][ops["cm_num"].try_cast(COMPARE_TYPE)])
        .when(system == "NUM", bare),
        F.array().cast("array<struct<us:string,matched_as:string,size:string>>"))


def convert_analysed(analysed, lookup, rules: Rules = INTENDED) -> Column:
    """array<string> of US sizes for an analysed label (may be empty, never holds NULL)."""
    a = _c(analysed)
    us = format_us_size(a["kids_num"], a["num"], rules)
    direct = F.when(us.isNotNull(), F.array(us)).otherwise(F.array().cast("array<string>"))
    return F.when(a["system"] == "US", direct).otherwise(F.filter(chart_matches(a, lookup, rules)["size"], lambda s: s.isNotNull()))


def sort_sizes(arr) -> Column:
    """Distinct size strings sorted by numeric value, ties by text, and those without one last."""
    def ranked(s: Column) -> Column:
        number = s.try_cast("double")
        return F.struct(number.isNull().alias("no_number"), number.alias("number"), s.alias("text"))

    return F.array_sort(F.transform(F.array_distinct(_c(arr)), ranked))["text"]


def listing_sizes(size_entries, brand, lookup, rules: Rules = INTENDED) -> Column:
    """US sizes of one listing: every entry's label converted, NULLs dropped, distinct, sorted."""
    labels = F.filter(F.transform(_c(size_entries), size_label), lambda s: s.isNotNull())
    parsed = F.transform(labels, lambda s: parse_label(s, brand, rules))
    systems = F.transform(parsed, lambda p: with_system(p, rules))
    analysed = F.transform(systems, lambda p: with_operands(p, rules))
    converted = F.transform(analysed, lambda a: convert_analysed(a, lookup, rules))
    return sort_sizes(F.flatten(converted))
