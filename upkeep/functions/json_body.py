"""Decoding raw JSON request bodies into typed columns.

A body is decoded once into `map<string,string>`: every top-level key is
present (explicit nulls as NULL values), so an absent key can be told from an
explicit null.  Values keep their JSON text (strings unquoted), and typed
access is a `try_cast` of that text, which also accepts ids and numbers sent
as JSON strings.  A value that does not convert is NULL here and reported as
invalid by the callers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from upkeep.functions.predicates import col

BODY_MAP = "map<string,string>"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_body(body: str | Column = "body") -> Column:
    """The body as a key → JSON text map; NULL unless it is one complete JSON object without repeated keys."""
    b = col(body)
    # The parsers stop at the end of the first value, so what follows it is only noticed inside brackets of both kinds.
    kind = F.schema_of_variant(F.try_parse_json(F.concat(F.lit('{"x":'), b, F.lit("}"))))
    alone = F.json_array_length(F.concat(F.lit("["), b, F.lit("]"))) == 1
    return F.when(kind.startswith("OBJECT<x: OBJECT<") & alone, F.from_json(b, BODY_MAP))


def has_key(m: Column, key: str) -> Column:
    return F.coalesce(F.array_contains(F.map_keys(m), F.lit(key)), F.lit(False))


def raw(m: Column, key: str) -> Column:
    """The key's value as text; NULL when absent or explicitly null."""
    return F.element_at(m, F.lit(key))


def sorted_keys(m: Column) -> Column:
    return F.coalesce(F.array_sort(F.map_keys(m)), F.array().cast("array<string>"))


def null_keys(m: Column) -> Column:
    nulls = F.map_filter(m, lambda k, v: v.isNull())
    return F.coalesce(F.array_sort(F.map_keys(nulls)), F.array().cast("array<string>"))


def as_long(text: Column) -> Column:
    return text.try_cast("bigint")


def as_date(text: Column) -> Column:
    """ISO yyyy-MM-dd only; other layouts (such as 13/03/2025) do not convert."""
    return F.when(text.rlike(ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def as_decimal(text: Column, precision: int = 5, scale: int = 2) -> Column:
    return text.try_cast(f"decimal({precision},{scale})")


def converts(text: Column, typed: Column) -> Column:
    """True when the value is NULL (clears) or converts to its column type."""
    return text.isNull() | typed.isNotNull()


def is_json_text(body: str | Column, key: str) -> Column:
    """Whether the body's top-level `key` holds a JSON string (not a number or list)."""
    v = F.try_parse_json(col(body))
    t = F.schema_of_variant(F.try_variant_get(v, f"$.{key}", "variant"))
    return F.coalesce(t == F.lit("STRING"), F.lit(False))


def long_list(text: Column) -> Column:
    """A JSON array's entries as bigint; an entry that is not an integer becomes NULL."""
    items = F.from_json(text, "array<string>")
    return F.transform(items, lambda x: x.try_cast("bigint"))
