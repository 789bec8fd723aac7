"""Basket (transaction) level analytics.

A basket is all valid lines sharing one ``transaction_id`` (exact text).
Baskets are built with ``groupBy``, so a transaction id that is reused by
very many lines is still reduced by partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blendstream.functions.columns import utc_date

# Accuracy of the approximate quantiles: relative rank error about 1/accuracy.
QUANTILE_ACCURACY = 10_000
# Size of the distinct-count sketch: 2^14 registers, a relative standard error under 1%.
SKETCH_BITS = 14


def basket_summary(purchases: DataFrame) -> DataFrame:
    """One row per transaction: lines, units, exact total, first time, membership."""
    return purchases.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("total_purchase").cast("decimal(28,2)").alias("basket_total"),
        F.min("transaction_time").alias("first_time"),
        F.bool_or(F.coalesce(F.col("is_member"), F.lit(False))).alias("is_member"))


def basket_size_distribution(baskets: DataFrame) -> DataFrame:
    """How many baskets have each line count, and their share of all baskets."""
    counts = baskets.groupBy("lines").agg(F.count(F.lit(1)).alias("baskets"))
    # One row per distinct line count, so a global window here is tiny.
    total = F.sum("baskets").over(Window.partitionBy())
    return counts.withColumn("share", (F.col("baskets") / total).cast("double"))


def basket_consistency_check(purchases: DataFrame) -> DataFrame:
    """Transactions whose lines disagree on time or on membership (nulls ignored)."""
    agg = purchases.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("transaction_time").alias("times"),
        F.bool_or(F.col("is_member")).alias("_any_true"),
        F.bool_or(~F.col("is_member")).alias("_any_false"))
    mixed = F.coalesce(F.col("_any_true") & F.col("_any_false"), F.lit(False))
    return agg.withColumn("mixed_membership", mixed) \
        .where((F.col("times") > 1) | F.col("mixed_membership")) \
        .select("transaction_id", "lines", "times", "mixed_membership")


def product_pairs(purchases: DataFrame) -> DataFrame:
    """For each pair of distinct products, the number of baskets holding both.

    Lines are first reduced to distinct (basket, product) rows, so a product
    repeated in a basket counts once and pairs are built from distinct
    products only; the self-join then pairs products within a basket.
    """
    items = purchases.select("transaction_id", "product_id").distinct()
    a = items.select("transaction_id", F.col("product_id").alias("product_a"))
    b = items.select("transaction_id", F.col("product_id").alias("product_b"))
    pairs = a.join(b, "transaction_id").where(F.col("product_a") < F.col("product_b"))
    return pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets"))


def basket_value_quantiles(baskets: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of basket value per UTC day."""
    q = F.percentile_approx(F.col("basket_total").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = baskets.groupBy(utc_date("first_time").alias("day")).agg(
        F.count(F.lit(1)).alias("baskets"), q.alias("_q"))
    return agg.select("day", "baskets", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


def approx_distinct_baskets(purchases: DataFrame) -> DataFrame:
    """Exact line count and estimated distinct baskets per product and UTC day."""
    return purchases.groupBy("product_id", utc_date("transaction_time").alias("day")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.hll_sketch_estimate(F.hll_sketch_agg("transaction_id", F.lit(SKETCH_BITS))).alias("baskets"))
