"""Typed rows back to JSON messages.

Fields are written in schema order, nulls as JSON null, times as
``yyyy-MM-dd HH:mm:ss.ffffff`` (always six digits), ids as JSON strings and
money as exact decimal numbers, so decoding a message gives the row back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blendstream.functions.columns import format_time
from blendstream.schemas import PRODUCT_COLUMNS, PURCHASE_COLUMNS, RESTOCK_COLUMNS

JSON_OPTIONS = {"ignoreNullFields": "false"}


def encode(df: DataFrame, columns: list[str], time_columns: tuple[str, ...]) -> F.Column:
    """One JSON object per row, fields in ``columns`` order; time columns as UTC text."""
    fields = [format_time(c).alias(c) if c in time_columns else F.col(c) for c in columns]
    return F.to_json(F.struct(*fields), JSON_OPTIONS)


def encode_purchase_messages(purchases: DataFrame) -> DataFrame:
    """Decoded purchase lines as purchase messages, keeping their coordinates."""
    return purchases.select("partition", "offset",
                            encode(purchases, PURCHASE_COLUMNS, ("transaction_time",)).alias("value"))


def encode_product_messages(products: DataFrame, key: str = "line_no",
                            topic: str = "shop.products") -> DataFrame:
    """Products as product messages, one per row, keyed by ``key``."""
    return products.select(key, F.lit(topic).alias("topic"),
                           encode(products, PRODUCT_COLUMNS, ("event_time",)).alias("value"))


def encode_restock_messages(events: DataFrame) -> DataFrame:
    """Restock events as restock messages, one per row."""
    return events.select(encode(events, RESTOCK_COLUMNS, ("event_time",)).alias("value"))
