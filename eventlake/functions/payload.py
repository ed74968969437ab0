"""Payload expressions: bytes to text, text to typed record, payload checks.

All of these are built-in JVM expressions, so they stay inside Spark's generated
code and never move rows through Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

# Strict JSON: single-quoted strings and bare NaN/Infinity are not JSON, so a payload
# using them decodes to NULLs like any other malformed text.
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END = "#end#"


def payload_text(value: Column | str = "value") -> Column:
    """Record value bytes as UTF-8 text, byte for byte; NULL stays NULL."""
    return F.col(value).cast("string") if isinstance(value, str) else value.cast("string")


def decode_payload(text: Column, schema: StructType) -> Column:
    """Parse JSON text into a struct of the given schema.

    Semantics (Spark's permissive JSON reader): each field takes the key of the same
    exact name, the last repeat winning; a missing, null or mistyped value gives NULL
    for that field only; string fields keep any other JSON value as its text;
    undeclared keys are ignored; text after the first complete value is ignored;
    non-JSON, NULL and empty text give a NULL struct.
    """
    return F.from_json(text, schema, JSON_OPTIONS)


def raw_fields(text: Column, schema: StructType) -> Column:
    """The declared fields of a payload as raw JSON text (NULL if missing or null).

    Same key matching as ``decode_payload``; comparing the two tells a mistyped
    value (raw present, typed NULL) from a missing one.
    """
    as_text = StructType([StructField(f.name, StringType(), True) for f in schema.fields])
    return F.from_json(text, as_text, JSON_OPTIONS)


def is_single_object(text: Column) -> Column:
    """True when the text, outer white space aside, is exactly one JSON object.

    ``json_object_keys`` accepts the text only if its first value is an object. The text
    is also parsed as the first element of an array that ends with a marker: anything
    after the object (a second one, a closing bracket, junk) moves or hides the marker,
    and malformed text gives no array. NULL input gives False.
    """
    framed = F.concat(F.lit("["), text, F.lit(f',"{_END}"]'))
    parts = F.from_json(framed, ArrayType(StringType()), JSON_OPTIONS)
    alone = (F.size(parts) == 2) & (F.get(parts, F.lit(1)) == _END)
    return F.json_object_keys(text).isNotNull() & F.coalesce(alone, F.lit(False))


def payload_keys(text: Column) -> Column:
    """Distinct top-level keys of a JSON object payload (NULL when not an object)."""
    return F.array_distinct(F.json_object_keys(text))
