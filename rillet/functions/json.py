"""JSON checks on Spark's VARIANT type, which keeps each value's JSON type.

``from_json`` with a declared schema cannot tell the string ``"3.9"`` from the number
``3.9`` and accepts partial documents; the variant functions can, and stay JVM-side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def parse_object(text: Column) -> Column:
    """The text as a VARIANT when it is one JSON object (nothing after it); else NULL.

    The parser ignores what follows a complete value. So the text is parsed as the first of two
    list elements: the second is in its place only if the first is all of the text.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"end"]')))
    single = text.rlike(r"^\s*\{") & (F.try_variant_get(pair, "$[1]", "string") == "end")
    return F.when(single, F.variant_get(pair, "$[0]", "variant"))


def at(v: Column, path: str) -> Column:
    """The value at a JSON path as a VARIANT: SQL NULL when missing, a variant null for JSON null."""
    return F.variant_get(v, path, "variant")


def json_type(v: Column) -> Column:
    """``OBJECT<...>``, ``ARRAY<...>``, ``STRING``, ``BIGINT``, ``DECIMAL(p,s)``, ``DOUBLE``,
    ``BOOLEAN`` or ``VOID`` (JSON null); NULL when the value is missing."""
    return F.schema_of_variant(v)


def is_missing_or_null(v: Column) -> Column:
    return v.isNull() | F.is_variant_null(v)


def is_object(v: Column) -> Column:
    return F.coalesce(json_type(v).startswith("OBJECT"), F.lit(False))


def is_string(v: Column) -> Column:
    return F.coalesce(json_type(v) == F.lit("STRING"), F.lit(False))


def is_number(v: Column) -> Column:
    t = json_type(v)
    return F.coalesce(t.isin(*_NUMBER_TYPES) | t.startswith("DECIMAL"), F.lit(False))


def as_string(v: Column) -> Column:
    return F.try_variant_get(v, "$", "string")


def as_text(v: Column) -> Column:
    """Strings unquoted; any other value as its JSON text."""
    return F.when(is_string(v), as_string(v)).otherwise(F.to_json(v))


def number_as_written(v: Column, name: str, text: Column) -> Column:
    """A number's own digits (``12.50``, ``1E2``) from the document's ``text``, where ``name`` is its key."""
    written = F.regexp_extract_all(text, F.lit(rf'"{name}"\s*:\s*(-?[0-9][0-9.eE+-]*)'), F.lit(1))
    equal = F.filter(written, lambda number: number.try_cast("double") == as_double(v))
    return F.coalesce(F.try_element_at(equal, F.lit(-1)), F.to_json(v))


def as_double(v: Column) -> Column:
    return F.try_variant_get(v, "$", "double")
