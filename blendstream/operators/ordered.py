"""Order-dependent computations without one giant window partition.

A window partitioned by a hot key (one product may hold a third of all
lines) or not partitioned at all puts every row of that key in one task.
The helpers here use a two-level plan instead:

1. cut each group into *blocks* that follow the order (a time bucket, or a
   value plus a hash salt when any order among ties is allowed);
2. summarise each block with an aggregate (small: one row per block);
3. run the order-dependent step over the block summaries to get what comes
   before each block;
4. join that back and finish inside each block, where a window partition is
   only one block large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SALT_BUCKETS = 256


def salt(*cols: str, buckets: int = DEFAULT_SALT_BUCKETS) -> Column:
    """A stable bucket number in ``[0, buckets)`` from a hash of ``cols``."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(buckets)).cast("int")


# Target rows per block when numbering rows within runs of equal values.
ROWS_PER_BLOCK = 1_000_000


def positions_by_value(df: DataFrame, group_cols: list[str], value_col: str, tie_cols: list[str],
                       name: str = "position", rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Number rows 1..n within each group in ascending ``value_col``; ties in any order.

    Each run of equal values is split by a hash of ``tie_cols`` into as many
    blocks as its size needs (about ``rows_per_block`` rows each), so even one
    huge run is numbered by many tasks; block sizes are then carried over
    the small table of blocks.
    """
    run_keys = group_cols + [value_col]
    runs = df.groupBy(*run_keys).agg(F.count(F.lit(1)).alias("_run"))
    pieces = F.greatest(F.lit(1), F.ceil(F.col("_run") / F.lit(rows_per_block))).cast("bigint")
    blocked = df.join(runs.select(*run_keys, pieces.alias("_pieces")), run_keys) \
        .withColumn("_salt", F.pmod(F.xxhash64(*[F.col(c) for c in tie_cols]), F.col("_pieces"))) \
        .drop("_pieces")
    block_keys = run_keys + ["_salt"]
    sizes = blocked.groupBy(*block_keys).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy(value_col, "_salt") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    inner = Window.partitionBy(*block_keys).orderBy(*tie_cols)
    return blocked.join(offsets, block_keys) \
        .withColumn(name, (F.col("_before") + F.row_number().over(inner)).cast("int")) \
        .drop("_salt", "_before")


def top_k_per_group(df: DataFrame, group_cols: list[str], order: list[Column], k: int,
                    tie_cols: list[str], rank_name: str = "rank",
                    buckets: int = DEFAULT_SALT_BUCKETS) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered 1..k.

    Two stages: keep the top ``k`` within salted sub-groups (a hash of
    ``tie_cols``), then rank the at most ``k x buckets`` survivors of each
    group.  Exact, because a group's top ``k`` are each in the top ``k`` of
    their sub-group; and no task holds more than one sub-group of a huge group.
    """
    salted = df.withColumn("_salt", salt(*tie_cols, buckets=buckets))
    first = Window.partitionBy(*group_cols, "_salt").orderBy(*order)
    survivors = salted.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k)
    final = Window.partitionBy(*group_cols).orderBy(*order)
    return survivors.withColumn(rank_name, F.row_number().over(final)) \
        .where(F.col(rank_name) <= k).drop("_salt", "_r") \
        .withColumn(rank_name, F.col(rank_name).cast("int"))


def running_sum_in_order(df: DataFrame, order_col: str, value: Column, name: str,
                         block_size: int = 100_000) -> DataFrame:
    """Running sum of ``value`` over the whole table in ascending ``order_col`` (unique, integral).

    Two-level: totals per block of ``block_size`` consecutive keys are summed
    over the small table of blocks, then added to the running sum inside
    each block.
    """
    blocked = df.withColumn("_v", value).withColumn(
        "_blk", F.floor(F.col(order_col) / F.lit(block_size)).cast("bigint"))
    totals = blocked.groupBy("_blk").agg(F.sum("_v").alias("_t"))
    carry = totals.select("_blk", F.coalesce(
        F.sum("_t").over(Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_before"))
    inside = Window.partitionBy("_blk").orderBy(order_col) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return blocked.join(carry, "_blk") \
        .withColumn(name, F.col("_before") + F.sum("_v").over(inside)) \
        .drop("_v", "_blk", "_before")


def neighbours_in_order(df: DataFrame, order_col: str, block_size: int = 100_000) -> DataFrame:
    """Add ``_prev`` and ``_next``: the previous and next value of a unique, integral ``order_col``.

    Two-level, like :func:`running_sum_in_order`: the neighbour across a block
    edge comes from the small table of block minima and maxima.
    """
    blocked = df.withColumn("_blk", F.floor(F.col(order_col) / F.lit(block_size)).cast("bigint"))
    edges = blocked.groupBy("_blk").agg(F.min(order_col).alias("_lo"), F.max(order_col).alias("_hi"))
    over = Window.orderBy("_blk")
    edges = edges.select("_blk", F.lag("_hi").over(over).alias("_prev_hi"),
                         F.lead("_lo").over(over).alias("_next_lo"))
    inside = Window.partitionBy("_blk").orderBy(order_col)
    return blocked.join(edges, "_blk") \
        .withColumn("_prev", F.coalesce(F.lag(order_col).over(inside), F.col("_prev_hi"))) \
        .withColumn("_next", F.coalesce(F.lead(order_col).over(inside), F.col("_next_lo"))) \
        .drop("_blk", "_prev_hi", "_next_lo")


def first_per_key(df: DataFrame, keys: list[str], order: list[str], descending: bool = False) -> DataFrame:
    """The first row of each key by ``order`` (ascending unless ``descending``).

    An aggregate over a struct led by the order columns, so a key with very
    many rows is reduced by partial aggregation rather than sorted in one
    task.  Among rows equal in ``order`` the remaining columns break the tie.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest])
    picked = df.groupBy(*keys).agg((F.max(packed) if descending else F.min(packed)).alias("_first"))
    return picked.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in order + rest])


def neighbours_per_key(df: DataFrame, keys: list[str], order: list[str], block: Column,
                       values: list[str]) -> DataFrame:
    """Add ``prev_<v>``, ``next_<v>`` and ``is_first`` for each row within its key, in ``order``.

    ``block`` must not decrease along ``order`` (a day of the order's time
    column, say).  Inside a block, ``lag``/``lead`` give the neighbours; at a
    block edge they come from the previous or next block's last or first row,
    found over the small table of per-block first and last rows.  So no task
    holds all rows of one key, however many it has.
    """
    blocked = df.withColumn("_blk", block)
    bkeys = keys + ["_blk"]
    packed = F.struct(*[F.col(c) for c in order + [v for v in values if v not in order]])
    ends = blocked.groupBy(*bkeys).agg(F.min(packed).alias("_first"), F.max(packed).alias("_last"))
    over_blocks = Window.partitionBy(*keys).orderBy("_blk")
    edges = ends.select(*bkeys, F.lag("_last").over(over_blocks).alias("_before"),
                        F.lead("_first").over(over_blocks).alias("_after"))
    inside = Window.partitionBy(*bkeys).orderBy(*order)
    last_inside = Window.partitionBy(*bkeys).orderBy(*[F.col(c).desc() for c in order])
    out = blocked.join(edges, bkeys) \
        .withColumn("_pos", F.row_number().over(inside)) \
        .withColumn("_rpos", F.row_number().over(last_inside))
    for v in values:
        out = out.withColumn(f"prev_{v}", F.when(F.col("_pos") == 1, F.col(f"_before.{v}"))
                             .otherwise(F.lag(v).over(inside))) \
            .withColumn(f"next_{v}", F.when(F.col("_rpos") == 1, F.col(f"_after.{v}"))
                        .otherwise(F.lead(v).over(inside)))
    return out.withColumn("is_first", (F.col("_pos") == 1) & F.col("_before").isNull()) \
        .drop("_blk", "_before", "_after", "_pos", "_rpos")
