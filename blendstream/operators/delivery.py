"""Delivery lag: how far topic arrival trails the sale, and which lines arrive too late.

Lines carry two clocks: ``transaction_time`` (the sale) and the broker
``timestamp`` (arrival).  A watermarked stream tracks the greatest sale time
seen so far and drops lines that trail it by more than the allowed delay;
:func:`late_purchases` finds exactly those lines in batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blendstream.functions.columns import utc_date

QUANTILE_ACCURACY = 10_000


def delivery_delay_profile(lines: DataFrame) -> DataFrame:
    """Approximate 50th, 95th and 99th percentile of arrival delay (seconds) per UTC day.

    ``lines`` are decoded purchases that kept the broker ``timestamp``.
    """
    delay = ((F.unix_micros("timestamp") - F.unix_micros("transaction_time")) / F.lit(1e6)) \
        .cast("double")
    q = F.percentile_approx(delay, [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    agg = lines.groupBy(utc_date("transaction_time").alias("day")).agg(
        F.count(F.lit(1)).alias("lines"), q.alias("_q"))
    return agg.select("day", "lines", F.col("_q")[0].alias("p50_s"), F.col("_q")[1].alias("p95_s"),
                      F.col("_q")[2].alias("p99_s"))


def late_purchases(lines: DataFrame, delay_seconds: int = 600, block_seconds: int = 10) -> DataFrame:
    """Lines whose sale time trails the greatest sale time seen before them by more than the delay.

    ``seen_max`` for a line is the greatest ``transaction_time`` among lines
    with a strictly earlier broker ``timestamp``.  A line exactly ``delay``
    behind is not late; the first arrivals are never late.

    The running maximum over arrival order is two-level: arrival time is cut
    into ``block_seconds`` blocks, block maxima are carried forward over the
    (small) table of blocks, and only the rest is done inside each block.
    """
    us = F.unix_micros("timestamp")
    blocked = lines.select("partition", "offset", "timestamp", "transaction_time",
                           us.alias("_ts"),
                           F.floor(us / F.lit(block_seconds * 1_000_000)).cast("bigint").alias("_blk"))
    block_max = blocked.groupBy("_blk").agg(F.max("transaction_time").alias("_bmax"))
    # One row per block, ordered globally: small, so a single-partition window is fine.
    carry = block_max.withColumn(
        "_prev_max", F.max("_bmax").over(Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1))
    ).drop("_bmax")
    inside = Window.partitionBy("_blk").orderBy("_ts").rangeBetween(Window.unboundedPreceding, -1)
    with_local = blocked.withColumn("_local_max", F.max("transaction_time").over(inside))
    joined = with_local.join(carry, "_blk")
    seen = F.greatest(F.col("_prev_max"), F.col("_local_max"))
    lateness = F.unix_micros(F.col("seen_max")) - F.unix_micros(F.col("transaction_time"))
    return joined.withColumn("seen_max", seen) \
        .where(F.col("seen_max").isNotNull()) \
        .withColumn("lateness_us", lateness) \
        .where(F.col("lateness_us") > F.lit(delay_seconds * 1_000_000)) \
        .select("partition", "offset", "timestamp", "transaction_time", "seen_max", "lateness_us")
