"""Encoding typed rows as messages reads back losslessly."""

from __future__ import annotations

from pyspark.sql import functions as F
from blendstream.operators.decode import decode_products, decode_purchases
from blendstream.operators.encode import encode_product_messages, encode_purchase_messages
from blendstream.plans import tables
from blendstream.schemas import PRODUCT_COLUMNS, PURCHASE_COLUMNS
from tests.helpers import row_set


def _as_messages(encoded, topic):
    return encoded.select(F.lit(topic).alias("topic"), "partition", "offset",
                          F.lit(None).cast("timestamp").alias("timestamp"),
                          F.lit(None).cast("binary").alias("key"), F.encode("value", "UTF-8").alias("value"))


def test_purchase_round_trip(spark, sf001):
    lines = decode_purchases(tables.purchase_messages(spark, sf001))
    encoded = encode_purchase_messages(lines)
    sample = encoded.first()["value"]
    assert sample.startswith('{"transaction_time":') and '"total_purchase"' in sample
    back = decode_purchases(_as_messages(encoded, "shop.purchases").withColumn(
        "timestamp", F.current_timestamp()))
    cols = ["partition", "offset", *PURCHASE_COLUMNS]
    assert row_set(back.select(*cols).collect()) == row_set(lines.select(*cols).collect())
