"""JSON message bodies, held as Spark VARIANT values.

A body is parsed once with ``try_parse_json``; anything that is not valid JSON
(null, empty, truncated, ``ping``, HTML) becomes null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OBJECT_MAP = "map<string,variant>"


# JSON white space, which may precede the opening brace of an object.
JSON_WHITESPACE = " \t\r\n"


def parse_json_object(body: Column) -> Column:
    """VARIANT of ``body`` when it is a JSON object, else null (arrays, scalars,
    JSON null and unparseable text all give null).  Valid JSON is an object exactly
    when its first non-blank character is ``{``, so the text is parsed only once."""
    looks_like_object = F.ltrim(body, F.lit(JSON_WHITESPACE)).startswith("{")
    return F.when(looks_like_object, F.try_parse_json(body))


def parsed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add ``value`` as column ``name`` through a one-row generator.

    The optimizer inlines a projected expression into every filter pushed below the
    projection; for a JSON parse that means parsing each body once per predicate.  A
    generated column is a real column, so filters above it reuse the parsed value."""
    return df.select("*", F.inline(F.array(F.struct(value.alias(name)))))


def field_text(obj: Column, key: str) -> Column:
    """Text of a top-level field: strings as they are, numbers and booleans as their
    JSON text, a missing key or JSON null as null."""
    return F.try_variant_get(obj, f"$.{key}", "string")


def field_type(obj: Column, key: str) -> Column:
    """Variant type name of a top-level field (``STRING``, ``BIGINT``, ``VOID`` ...)."""
    return F.schema_of_variant(F.variant_get(obj, f"$.{key}", "variant"))


def is_nonempty_string_field(obj: Column, key: str) -> Column:
    """True when the field holds a JSON string with at least one character."""
    return F.coalesce(
        (field_type(obj, key) == F.lit("STRING")) & (F.length(field_text(obj, key)) > 0),
        F.lit(False),
    )


def with_field(obj: Column, key: str, value: Column) -> Column:
    """JSON text of object ``obj`` with ``key`` set to ``value`` (replaced or added);
    every other key keeps its JSON value."""
    m = obj.try_cast(OBJECT_MAP)
    kept = F.map_filter(m, lambda k, _v: k != F.lit(key))
    return F.to_json(F.map_concat(kept, F.create_map(F.lit(key), value.cast("variant"))))
