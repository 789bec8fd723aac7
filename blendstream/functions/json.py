"""Strict reading of JSON message payloads into typed columns.

A payload is accepted only when its bytes are valid UTF-8 and the text is
exactly one JSON object: no bare strings, arrays, trailing content,
single quotes, ``NaN`` or duplicate keys.  The text is parsed once into a
VARIANT; each field is then read with an exact kind check, so a number never
passes as text, nor text as a boolean.

The strictness trick: the text is parsed as the first element of an array whose
second element is a mark.  Anything after the first value makes the array
invalid, moves the mark or cuts it off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from blendstream.functions.columns import parse_time_text

# White space that JSON allows around a value.
JSON_SPACE = " \t\r\n"
INTEGER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def payload_text(value: Column) -> Column:
    """The payload as text, or null when it is null or not valid UTF-8."""
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def wrapped_payload(text: Column) -> Column:
    """The text parsed as the first element of a JSON array, ``[text, mark]``, as VARIANT.

    The mark is a hash of the text, so no text can supply it itself.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")))


def is_single(text: Column, wrapped: Column, opening: str) -> Column:
    """True when ``text`` is exactly one JSON value that starts with ``opening``.

    The parser ignores what follows a complete array, so a text that closes the
    array itself shows by its missing mark, and one of several values by a mark
    in another place.
    """
    marked = F.try_variant_get(wrapped, "$[1]", "bigint").eqNullSafe(F.xxhash64(text))
    return marked & F.variant_get(wrapped, "$[2]", "variant").isNull() \
        & F.ltrim(text, F.lit(JSON_SPACE)).startswith(opening)


def is_single_object(text: Column, wrapped: Column) -> Column:
    """True when the text is exactly one JSON object."""
    return is_single(text, wrapped, "{")


def single_object(text: Column, wrapped: Column) -> Column:
    """The object that is the whole text, or null."""
    return F.when(is_single_object(text, wrapped), F.variant_get(wrapped, "$[0]", "variant"))


def wrapped_field(wrapped: Column, name: str) -> Column:
    """A field of the object inside ``[text]``, as VARIANT (null when absent)."""
    return F.variant_get(wrapped, f"$[0].{name}", "variant")


def field(obj: Column, name: str) -> Column:
    """A field of a VARIANT object, still as VARIANT (null when absent)."""
    return F.variant_get(obj, f"$.{name}", "variant")


def kind(value: Column) -> Column:
    """The JSON kind of a VARIANT value: STRING, BIGINT, DECIMAL(p,s), BOOLEAN, VOID, ..."""
    return F.schema_of_variant(value)


def _is_number(k: Column) -> Column:
    return k.isin(*INTEGER_KINDS) | k.startswith("DECIMAL") | k.isin("DOUBLE", "FLOAT")


def as_string(value: Column, k: Column | None = None) -> Column:
    """Text of a JSON string; null for any other kind.  ``k`` is the value's kind, if known."""
    k = kind(value) if k is None else k
    return F.when(k == "STRING", F.try_variant_get(value, "$", "string"))


def as_boolean(value: Column, k: Column | None = None) -> Column:
    """A JSON true/false; null for any other kind."""
    k = kind(value) if k is None else k
    return F.when(k == "BOOLEAN", F.try_variant_get(value, "$", "boolean"))


def as_integer(value: Column, dtype: str = "bigint", k: Column | None = None) -> Column:
    """A JSON integer (no fraction) that fits ``dtype``; null otherwise."""
    k = kind(value) if k is None else k
    return F.when(k.isin(*INTEGER_KINDS), F.try_variant_get(value, "$", dtype))


def as_decimal(value: Column, dtype: str = "decimal(12,2)", k: Column | None = None) -> Column:
    """A JSON number as an exact decimal of ``dtype``; null for other kinds."""
    k = kind(value) if k is None else k
    return F.when(_is_number(k), F.try_variant_get(value, "$", dtype))


def as_time(value: Column, k: Column | None = None) -> Column:
    """A JSON string holding ``yyyy-MM-dd HH:mm:ss[.ffffff]``, read as UTC."""
    return parse_time_text(as_string(value, k))
