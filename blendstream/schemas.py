"""Typed schemas of the tables the jobs read and write, defined once.

Money is exact decimal throughout: unit prices ``DECIMAL(12,2)``, line totals
``DECIMAL(18,2)``, sums ``DECIMAL(28,2)``, rates ``DECIMAL(5,4)``.  Times are
UTC ``TIMESTAMP`` values.  Column roles (dimension, metric, time) are kept in
field metadata so table specs can be derived from the schema.
"""

from __future__ import annotations

from pyspark.sql import types as T

PRICE = T.DecimalType(12, 2)
LINE_TOTAL = T.DecimalType(18, 2)
SUM_MONEY = T.DecimalType(28, 2)
RATE = T.DecimalType(5, 4)
MEAN6 = T.DecimalType(22, 6)


def _f(name: str, dtype: T.DataType, role: str = "dimension", nullable: bool = True) -> T.StructField:
    return T.StructField(name, dtype, nullable, {"role": role})


# Raw message log, the record layout of a topic: one payload per row.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

# One timestamped version of a product (the products topic payload).
PRODUCT_SCHEMA = T.StructType([
    _f("event_time", T.TimestampType(), "time", False),
    _f("product_id", T.StringType(), nullable=False),
    _f("category", T.StringType()),
    _f("item", T.StringType()),
    _f("size", T.StringType()),
    _f("cogs", PRICE, "metric"),
    _f("price", PRICE, "metric"),
    _f("inventory_level", T.IntegerType(), "metric"),
    _f("contains_fruit", T.BooleanType()),
    _f("contains_veggies", T.BooleanType()),
    _f("contains_nuts", T.BooleanType()),
    _f("contains_caffeine", T.BooleanType()),
    _f("propensity_to_buy", T.LongType(), "metric"),
])
PRODUCT_COLUMNS = [f.name for f in PRODUCT_SCHEMA.fields]
# The products table keeps every payload field except the sampling weight.
PRODUCT_TABLE_COLUMNS = PRODUCT_COLUMNS[:-1]

# One purchase line item (the purchases topic payload).
PURCHASE_SCHEMA = T.StructType([
    _f("transaction_time", T.TimestampType(), "time", False),
    _f("transaction_id", T.StringType(), nullable=False),
    _f("product_id", T.StringType(), nullable=False),
    _f("price", PRICE, "metric", False),
    _f("quantity", T.IntegerType(), "metric", False),
    _f("is_member", T.BooleanType()),
    _f("member_discount", RATE, "metric"),
    _f("add_supplements", T.BooleanType()),
    _f("supplement_price", PRICE, "metric"),
    _f("total_purchase", LINE_TOTAL, "metric", False),
])
PURCHASE_COLUMNS = [f.name for f in PURCHASE_SCHEMA.fields]

# One restocking report (the restocks topic payload).
RESTOCK_SCHEMA = T.StructType([
    _f("event_time", T.TimestampType(), "time", False),
    _f("product_id", T.StringType(), nullable=False),
    _f("existing_level", T.LongType(), "metric", False),
    _f("stock_quantity", T.IntegerType(), "metric", False),
    _f("new_level", T.LongType(), "metric", False),
])
RESTOCK_COLUMNS = [f.name for f in RESTOCK_SCHEMA.fields]

# A purchase line with the attributes of its product version.
ENRICHED_COLUMNS = [
    "transaction_time", "transaction_id", "product_id", "product_category", "product_name",
    "product_size", "product_cogs", "product_price", "contains_fruit", "contains_veggies",
    "contains_nuts", "contains_caffeine", "purchase_price", "purchase_quantity", "is_member",
    "member_discount", "add_supplements", "supplement_price", "total_purchase",
]

# Per-product, per-minute pre-aggregate.
ROLLUP_COLUMNS = ["product_id", "transaction_count", "total_quantity", "total_purchases",
                  "minutes_since_epoch"]

# The catalog file as rows of raw text cells, in file column order.
CATALOG_CELLS = ["id", "category", "item", "size", "cogs", "price", "inventory",
                 "contains_fruit", "contains_veggies", "contains_nuts", "contains_caffeine",
                 "cat_weight", "item_weight", "total_weight", "range_weight"]
CATALOG_ROWS_SCHEMA = T.StructType(
    [T.StructField("line_no", T.LongType(), False)]
    + [T.StructField(c, T.StringType()) for c in CATALOG_CELLS])
