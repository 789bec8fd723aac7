"""Decode message payloads into typed rows, and quarantine the rest.

Each ``decode_*`` keeps one row per valid message (distinct partition and
offset) with the message coordinates and the typed payload fields; the
matching ``*_rejects`` keeps every other distinct message with its raw
payload.  Both come from one validity expression, so together they hold
each distinct message exactly once.

At scale the payload is parsed before the de-duplication shuffle, so only
the narrow typed columns cross the network, never the raw payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blendstream.functions.json import (
    as_boolean, as_decimal, as_integer, as_string, as_time, field, is_single_object, kind, payload_text,
    wrapped_field, wrapped_payload,
)
from blendstream.schemas import PRODUCT_COLUMNS, PURCHASE_COLUMNS, RESTOCK_COLUMNS
from blendstream.sources.topics import distinct_messages, messages_once

COORDINATES = ["partition", "offset"]


def _f(name: str) -> Column:
    return F.col(f"_f_{name}")


def _k(name: str) -> Column:
    return F.col(f"_k_{name}")


def _reader(reader, name: str, dtype: str | None) -> Column:
    if dtype:
        return reader(_f(name), dtype, k=_k(name))
    return reader(_f(name), k=_k(name))


# Payload fields per topic: (name, reader, Spark type).  Readers check the
# JSON kind, so a value of the wrong kind reads as null.
PURCHASE_FIELDS = [
    ("transaction_time", as_time, None),
    ("transaction_id", as_string, None),
    ("product_id", as_string, None),
    ("price", as_decimal, "decimal(12,2)"),
    ("quantity", as_integer, "int"),
    ("is_member", as_boolean, None),
    ("member_discount", as_decimal, "decimal(5,4)"),
    ("add_supplements", as_boolean, None),
    ("supplement_price", as_decimal, "decimal(12,2)"),
    ("total_purchase", as_decimal, "decimal(18,2)"),
]
PURCHASE_REQUIRED = ["transaction_time", "transaction_id", "product_id", "price", "quantity",
                     "total_purchase"]

PRODUCT_FIELDS = [
    ("event_time", as_time, None),
    ("product_id", as_string, None),
    ("category", as_string, None),
    ("item", as_string, None),
    ("size", as_string, None),
    ("cogs", as_decimal, "decimal(12,2)"),
    ("price", as_decimal, "decimal(12,2)"),
    ("inventory_level", as_integer, "int"),
    ("contains_fruit", as_boolean, None),
    ("contains_veggies", as_boolean, None),
    ("contains_nuts", as_boolean, None),
    ("contains_caffeine", as_boolean, None),
    ("propensity_to_buy", as_integer, "bigint"),
]
PRODUCT_REQUIRED = ["event_time", "product_id"]

RESTOCK_FIELDS = [
    ("event_time", as_time, None),
    ("product_id", as_string, None),
    ("existing_level", as_integer, "bigint"),
    ("stock_quantity", as_integer, "int"),
    ("new_level", as_integer, "bigint"),
]
RESTOCK_REQUIRED = RESTOCK_COLUMNS


def read_fields(df: DataFrame, obj: Column, fields, required: list[str], keep: list[str],
                wrapped: bool = False) -> DataFrame:
    """Typed payload fields of a VARIANT column, plus the ``keep`` columns and ``_valid``.

    ``obj`` is a JSON object, or with ``wrapped`` the array ``[object]``.
    Three projections, so each step runs once per row: pull each field out,
    find its JSON kind, then convert by kind.  Shared by message decoding and
    export loading, so both apply the same field rules.
    """
    names = [name for name, _, _ in fields]
    get = (lambda n: wrapped_field(obj, n)) if wrapped else (lambda n: field(obj, n))
    pulled = df.select(*keep, *[get(n).alias(f"_f_{n}") for n in names])
    kinds = pulled.select(*keep, *[_f(n) for n in names], *[kind(_f(n)).alias(f"_k_{n}") for n in names])
    typed = kinds.select(*keep, *[_reader(reader, name, dtype).alias(name) for name, reader, dtype in fields])
    valid = F.lit(True)
    for name in required:
        valid = valid & F.col(name).isNotNull()
    return typed.withColumn("_valid", valid)


def _typed(messages: DataFrame, fields, required: list[str]) -> DataFrame:
    """All messages with typed fields and a ``_valid`` flag (no de-duplication yet).

    The payload is parsed once, as the only element of ``[text]``; a payload
    that is not exactly one JSON object gets no fields and is invalid.
    """
    cols = ["topic", "partition", "offset", "timestamp", "value"]
    text = messages.select(*cols, payload_text(F.col("value")).alias("_text"))
    parsed = text.select(*cols, "_text", wrapped_payload(F.col("_text")).alias("_w"))
    checked = parsed.select(*cols, F.when(is_single_object(F.col("_text"), F.col("_w")), F.col("_w"))
                            .alias("_w"))
    return read_fields(checked, F.col("_w"), fields, required, cols, wrapped=True)


def _decoded(messages: DataFrame, fields, required: list[str], columns: list[str],
             keep_timestamp: bool, watermark: tuple[str, str] | None = None) -> DataFrame:
    # De-duplicate before filtering: a filter on the validity flag above the
    # aggregate cannot be pushed under the JSON projection, so the payload is
    # parsed once per row and never re-parsed inside the filter.
    once = messages.isStreaming and not watermark
    typed = _typed(messages_once(messages) if once else messages, fields, required) \
        .select("topic", *COORDINATES, "timestamp", *columns, "_valid")
    if once:
        # A filter that needs a random column stays above the parse too.
        out = typed.withColumn("_any", F.rand()).where(F.col("_valid") & (F.col("_any") >= 0)).drop("topic", "_valid", "_any")
        return out if keep_timestamp else out.drop("timestamp")
    if watermark:
        # The time of a message that is not accepted must not move the watermark.
        typed = typed.withColumn(watermark[0], F.when(F.col("_valid"), F.col(watermark[0])))
    deduped = distinct_messages(typed, ("topic", *COORDINATES), watermark)
    out = deduped.where(F.col("_valid")).drop("topic", "_valid")
    return out if keep_timestamp else out.drop("timestamp")


def _rejected(messages: DataFrame, fields, required: list[str]) -> DataFrame:
    typed = _typed(messages, fields, required).select(
        "topic", *COORDINATES, "timestamp", "value", "_valid")
    return distinct_messages(typed, ("topic", "partition", "offset")) \
        .where(~F.col("_valid")).drop("_valid")


def decode_purchases(messages: DataFrame, keep_timestamp: bool = False,
                     watermark: tuple[str, str] | None = None) -> DataFrame:
    """Valid purchase lines, one per distinct message, typed by the purchase schema.

    Required: ``transaction_time`` (time text), ``transaction_id`` and
    ``product_id`` (strings), ``price`` and ``total_purchase`` (numbers),
    ``quantity`` (integer).  The membership and supplement fields stay null
    when null, absent or of another kind.  Unknown fields are ignored.
    ``keep_timestamp`` also keeps the broker ``timestamp``.  For streams,
    ``watermark`` (column, delay), e.g. ``("transaction_time", "10 minutes")``, drops
    later lines and bounds the state; without it no line is ever dropped.
    """
    return _decoded(messages, PURCHASE_FIELDS, PURCHASE_REQUIRED, PURCHASE_COLUMNS, keep_timestamp,
                    watermark)


def examined_purchases(messages: DataFrame) -> DataFrame:
    """Every distinct purchase message with its typed fields, and whether it is ``valid``.

    The payload, ``value``, is kept only where it isn't.  For jobs that need both the
    lines and the rejects: each payload is parsed once.
    """
    typed = _typed(messages, PURCHASE_FIELDS, PURCHASE_REQUIRED).select(
        "topic", *COORDINATES, "timestamp", *PURCHASE_COLUMNS, F.col("_valid").alias("valid"),
        F.when(~F.col("_valid"), F.col("value")).alias("value"))
    return distinct_messages(typed, ("topic", *COORDINATES)).drop("topic")


def purchase_rejects(messages: DataFrame) -> DataFrame:
    """Distinct purchase messages that :func:`decode_purchases` does not accept, raw."""
    return _rejected(messages, PURCHASE_FIELDS, PURCHASE_REQUIRED).drop("topic")


def decode_products(messages: DataFrame, keep_timestamp: bool = False) -> DataFrame:
    """Valid product versions, one per distinct message.

    Required: ``event_time`` (time text) and ``product_id`` (string); every
    other field is null when null, absent or of the wrong kind.
    """
    return _decoded(messages, PRODUCT_FIELDS, PRODUCT_REQUIRED, PRODUCT_COLUMNS, keep_timestamp)


def product_rejects(messages: DataFrame) -> DataFrame:
    """Distinct product messages that :func:`decode_products` does not accept, raw."""
    return _rejected(messages, PRODUCT_FIELDS, PRODUCT_REQUIRED)


def decode_restocks(messages: DataFrame, keep_timestamp: bool = False) -> DataFrame:
    """Valid restock reports, one per distinct message; levels kept as reported."""
    return _decoded(messages, RESTOCK_FIELDS, RESTOCK_REQUIRED, RESTOCK_COLUMNS, keep_timestamp)


def restock_rejects(messages: DataFrame) -> DataFrame:
    """Distinct restock messages that :func:`decode_restocks` does not accept, raw."""
    return _rejected(messages, RESTOCK_FIELDS, RESTOCK_REQUIRED)


def topic_rejects(product_messages: DataFrame, restock_messages: DataFrame) -> DataFrame:
    """Undecodable product and restock messages together, tagged by topic."""
    return product_rejects(product_messages).unionByName(restock_rejects(restock_messages))
