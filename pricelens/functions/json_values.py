"""Tests and conversions on JSON values held as Spark variants.

Decoding keeps loosely typed leaves (text fields, rates, NPIs) as variants so
that the JSON type each value had in the file can be checked exactly: Spark's
plain string conversion would accept a number or an object where the record
type requires text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_TYPES = ("BIGINT", "DOUBLE")


def json_type(v: Column) -> Column:
    """The variant's type name, e.g. STRING, BIGINT, DECIMAL(4,2), VOID."""
    return F.schema_of_variant(v)


def is_json_text(v: Column) -> Column:
    """True when the value is a JSON string, JSON null or absent."""
    return v.isNull() | json_type(v).isin("STRING", "VOID")


def is_json_number(v: Column) -> Column:
    """True when the value is a JSON number, JSON null or absent."""
    t = json_type(v)
    return v.isNull() | t.isin("VOID", *_NUMBER_TYPES) | t.startswith("DECIMAL")


def is_json_number_or_text(v: Column) -> Column:
    """True for a string, a number, null or absent (billing codes may be numbers)."""
    t = json_type(v)
    return (
        v.isNull() | t.isin("STRING", "VOID", *_NUMBER_TYPES) | t.startswith("DECIMAL")
    )


def is_json_object(text: Column) -> Column:
    """True when the text is one JSON object and nothing else but white space.

    Parsers stop after the first value; inside an array, whatever follows it
    either breaks the array or moves its end mark.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"~end~"]')))
    return F.coalesce(
        text.rlike(r"^[ \t\n\r]*\{") & (F.try_variant_get(wrapped, "$[1]", "string") == "~end~"), F.lit(False))


def json_text(v: Column) -> Column:
    """A string or number leaf as text; NULL for JSON null or absent."""
    return F.variant_get(v, "$", "string")


def json_double(v: Column) -> Column:
    """A numeric leaf as a double; NULL for JSON null or absent."""
    return F.variant_get(v, "$", "double")


def all_true(arr: Column, predicate) -> Column:
    """``forall`` that treats a NULL array as vacuously true."""
    return F.coalesce(F.forall(arr, predicate), F.lit(True))
