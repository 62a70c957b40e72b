"""JSON attribute handling on Spark's VARIANT type: parse, find the size container, read labels
and write the converted sizes back, keeping every other key."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def once(value, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that it names several times, which Spark would otherwise compute each time."""
    return F.get(F.transform(F.array(_c(value)), use), F.lit(0))


def strict_json(text) -> Column:
    """The text as a variant if all of it is one JSON value, else NULL.

    Spark's parser stops after the first value.  Inside an array that goes on, anything that follows
    the value breaks the array or changes its length."""
    end = "\u241f end"
    inside = F.try_parse_json(F.concat(F.lit("["), _c(text), F.lit(f',"{end}"]')))

    def whole(v: Column) -> Column:
        return (F.try_variant_get(v, "$[1]", "string") == end) & F.try_variant_get(v, "$[2]", "variant").isNull()

    return once(inside, lambda v: F.when(whole(v), F.try_variant_get(v, "$[0]", "variant")))


def parse_extra(extra_raw="extra") -> Column:
    """Strict JSON as a variant; NULL, empty or malformed text becomes the empty object."""
    x = _c(extra_raw)
    # Empty text is common and never JSON; skip the parser for it.
    return F.coalesce(F.when(x != "", strict_json(x)), F.parse_json(F.lit("{}")))


def json_kind(v) -> Column:
    """JSON type name of a variant: object, array, string, number, boolean or null."""
    schema = F.schema_of_variant(_c(v))
    return (
        F.when(schema.startswith("OBJECT"), F.lit("object"))
        .when(schema.startswith("ARRAY"), F.lit("array"))
        .when(schema == "STRING", F.lit("string"))
        .when(schema == "BOOLEAN", F.lit("boolean"))
        .when(schema == "VOID", F.lit("null"))
        .when(schema.isNotNull(), F.lit("number"))
    )


def as_object(v) -> Column:
    """The variant as map<string, variant> when it is an object, else NULL."""
    return F.try_variant_get(_c(v), "$", "map<string,variant>")


def object_keys(v) -> Column:
    """Top-level keys in binary order; [] for non-objects."""
    return F.coalesce(F.sort_array(F.map_keys(as_object(v))), F.array().cast("array<string>"))


def nested_sizes(v) -> Column:
    """`sizes` inside JSON text held under the key `extra`, when that text is an object."""
    inner = F.try_variant_get(_c(v), "$.extra", "variant")
    text = F.when(F.schema_of_variant(inner) == "STRING", F.try_variant_get(inner, "$", "string"))
    return F.try_variant_get(strict_json(text), "$.sizes", "variant")


def size_source(v) -> Column:
    """Which container holds the size entries: 'sizes', 'variants', 'nested' or 'none'.

    A present key wins even when it holds JSON null or an empty array."""
    v = _c(v)
    return (
        F.when(F.try_variant_get(v, "$.sizes", "variant").isNotNull(), F.lit("sizes"))
        .when(F.try_variant_get(v, "$.variants", "variant").isNotNull(), F.lit("variants"))
        .when(nested_sizes(v).isNotNull(), F.lit("nested"))
        .otherwise(F.lit("none"))
    )


def size_container(v) -> Column:
    """The first present of `sizes`, `variants` and the nested `sizes`; NULL when none."""
    v = _c(v)
    return F.coalesce(
        F.try_variant_get(v, "$.sizes", "variant"),
        F.try_variant_get(v, "$.variants", "variant"),
        nested_sizes(v),
    )


def entries(container) -> Column:
    """Entries of a container: array elements, or object values; [] for scalars and NULL."""
    return once(container, lambda c: F.coalesce(
        F.try_variant_get(c, "$", "array<variant>"),
        F.map_values(F.try_variant_get(c, "$", "map<string,variant>")),
        F.array().cast("array<variant>"),
    ))


def size_entries(v) -> Column:
    """array<variant> of the size entries of a parsed `extra`."""
    return entries(size_container(v))


def size_label(entry) -> Column:
    """First non-empty of the entry's `label`, its `size`, and the entry itself as text."""
    e = _c(entry)
    return F.coalesce(
        F.nullif(F.try_variant_get(e, "$.label", "string"), F.lit("")),
        F.nullif(F.try_variant_get(e, "$.size", "string"), F.lit("")),
        F.nullif(F.try_variant_get(e, "$", "string"), F.lit("")),
    )


def set_sizes(v, sizes) -> Column:
    """JSON text of the object with top-level `sizes` set to `sizes` (array<string>).

    Every other key keeps its value; a non-object is treated as {}."""
    obj = F.coalesce(as_object(v), F.create_map().cast("map<string,variant>"))
    kept = F.map_filter(obj, lambda k, _: k != F.lit("sizes"))
    return F.to_json(F.map_concat(kept, F.create_map(F.lit("sizes"), _c(sizes).cast("variant"))))
