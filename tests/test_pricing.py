"""Line pricing from list price, quantity and flags."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from blendstream.operators.pricing import price_lines

CASES = [
    # price, quantity, supplement added, member, expected total
    ("4.99", 1, True, False, "6.98"),
    ("5.99", 1, True, True, "7.18"),
    ("5.99", 1, True, False, "7.98"),
    ("5.99", 2, True, True, "14.36"),
    ("4.99", 1, True, True, "6.28"),
    ("1.25", 1, False, True, "1.13"),
    ("2.00", 3, None, None, "6.00"),
]


@pytest.mark.parametrize("price,qty,supp,member,expected", CASES)
def test_price_lines(spark, price, qty, supp, member, expected):
    df = spark.createDataFrame([(price, qty, supp, member, expected)],
                               "p string, quantity int, add_supplements boolean, is_member boolean, t string")
    df = df.select(F.col("p").cast("decimal(12,2)").alias("price"), "quantity", "add_supplements", "is_member",
                   F.col("t").cast("decimal(18,2)").alias("total_purchase"))
    row = price_lines(df).first()
    assert row["computed_total"] == Decimal(expected)
    assert row["total_matches"]


def test_sort_formatted_orders_by_value(spark):
    from blendstream.operators.reports import sort_formatted
    df = spark.createDataFrame([("a", "999.00"), ("b", "1,000.00"), ("c", "131,072.01"), ("d", "131,072.02")],
                               "product_id string, sales string")
    assert [r["sales"] for r in sort_formatted(df, "sales").collect()] == \
        ["131,072.02", "131,072.01", "1,000.00", "999.00"]
