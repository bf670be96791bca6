"""Strict JSON reading with variants.

``from_json`` coerces a JSON number into a string field and back; the rules
here need the JSON type itself ("a JSON string of digits", "the JSON boolean
true"), so bodies are parsed to ``variant`` and typed with
``schema_of_variant``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse(text: Column) -> Column:
    """Parse JSON text to a variant; null when it is not JSON."""
    return F.try_parse_json(text)


def at(v: Column, path: str) -> Column:
    """The sub-value at a JSONPath-like ``$.a.b`` path, as a variant (null if absent)."""
    return F.try_variant_get(v, path, "variant")


def jtype(v: Column) -> Column:
    """The JSON type of a variant: OBJECT, ARRAY, STRING, BOOLEAN, BIGINT,
    DECIMAL, DOUBLE, VOID (JSON null), or null when absent."""
    t = F.schema_of_variant(v)
    return F.when(v.isNotNull(), F.regexp_extract(t, r"^([A-Z]+)", 1))


def is_object(v: Column) -> Column:
    return F.coalesce(jtype(v) == "OBJECT", F.lit(False))


def is_string(v: Column) -> Column:
    return F.coalesce(jtype(v) == "STRING", F.lit(False))


def is_true(v: Column) -> Column:
    """True only for the JSON boolean true."""
    return F.coalesce((jtype(v) == "BOOLEAN") & F.try_variant_get(v, "$", "boolean"), F.lit(False))


def is_number(v: Column) -> Column:
    return F.coalesce(jtype(v).isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DECIMAL", "DOUBLE", "FLOAT"),
                      F.lit(False))


def as_string(v: Column) -> Column:
    """The text of a JSON string; null for any other type."""
    return F.when(is_string(v), F.try_variant_get(v, "$", "string"))


def as_double(v: Column) -> Column:
    return F.when(is_number(v), F.try_variant_get(v, "$", "double"))


def as_decimal(v: Column, precision: int = 38, scale: int = 6) -> Column:
    return F.when(is_number(v), F.try_variant_get(v, "$", f"decimal({precision},{scale})"))


def is_whole_number(v: Column) -> Column:
    """A JSON number with a whole value: ``250``, ``250.0`` and ``1e3`` count."""
    d = as_double(v)
    return F.coalesce(is_number(v) & (d == F.floor(d)) & ~F.isnan(d), F.lit(False))


# Pieces of JSON text: a string, a number, or what stands between them.
_PIECES = r'("(?:[^"\\]++|\\.)*+"|-?[0-9][0-9.eE+-]*|[^"0-9-]+)'


def canonical(v: Column) -> Column:
    """Canonical text of a JSON value: keys sorted at every depth, array order
    kept, no white space, and numbers without exponent or closing zeros
    (``2``, ``2.0`` and ``2e0`` are one value). Equal JSON values give equal text."""
    text = F.to_json(v)

    def plain(piece: Column) -> Column:
        number = F.when(piece.rlike("^-?[0-9].*[.eE]"), piece.try_cast("decimal(38,12)").cast("string"))
        return F.coalesce(F.regexp_replace(number, r"\.?0+$", ""), piece)

    pieces = F.regexp_extract_all(text, F.lit(_PIECES), F.lit(1))
    return F.when(text.rlike("[0-9][.eE]"), F.array_join(F.transform(pieces, plain), "")).otherwise(text)
