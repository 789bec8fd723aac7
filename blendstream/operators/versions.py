"""Product versions: the current version, the opening version, point-in-time lookup.

The products topic is a changelog: every release republishes each product
with a new ``event_time``.  Versions are ordered by ``(event_time,
partition, offset)``; the later one wins a tie.

Latest and earliest versions are aggregates (``max``/``min`` of a struct led
by the ordering key), not row-numbered windows, so a product with very many
versions is reduced by map-side partial aggregation instead of landing in one
task.  Joins to the fact table are plain joins: adaptive execution
broadcasts the product side when its measured size is small and otherwise
keeps a sort-merge join with skew splitting for hot products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blendstream.functions.columns import MICROS_PER_DAY
from blendstream.operators.ordered import neighbours_per_key
from blendstream.schemas import PRODUCT_COLUMNS

VERSION_ORDER = ["event_time", "partition", "offset"]
ATTRIBUTES = [c for c in PRODUCT_COLUMNS if c not in ("event_time", "product_id")]


def _pick_version(versions: DataFrame, latest: bool) -> DataFrame:
    packed = F.struct(*[F.col(c) for c in VERSION_ORDER + ["product_id"] + ATTRIBUTES])
    agg = F.max(packed) if latest else F.min(packed)
    picked = versions.groupBy("product_id").agg(agg.alias("_v"))
    return picked.select(*[F.col(f"_v.{c}").alias(c) for c in VERSION_ORDER + ["product_id"] + ATTRIBUTES])


def latest_products(versions: DataFrame) -> DataFrame:
    """The current version of each product: greatest event_time, then partition, then offset.

    Every field is that version's, nulls included; nothing is merged.
    """
    return _pick_version(versions, latest=True).select(*PRODUCT_COLUMNS, "partition", "offset")


def earliest_products(versions: DataFrame) -> DataFrame:
    """The first version of each product: least event_time, then partition, then offset."""
    return _pick_version(versions, latest=False).select(*PRODUCT_COLUMNS, "partition", "offset")


def opening_stock(versions: DataFrame) -> DataFrame:
    """Opening stock per product: inventory_level of its first version, null read as 0."""
    first = earliest_products(versions)
    return first.select("product_id",
                        F.coalesce(F.col("inventory_level").cast("bigint"), F.lit(0)).alias("opening_level"))


def _shape_enriched(joined: DataFrame, keep: list[str]) -> DataFrame:
    """Name the joined columns as an enriched purchase line, after the ``keep`` columns."""
    return joined.select(
        *[F.col(c) for c in keep],
        "transaction_time", "transaction_id", "product_id",
        F.col("category").alias("product_category"), F.col("item").alias("product_name"),
        F.col("size").alias("product_size"), F.col("cogs").alias("product_cogs"),
        F.col("v_price").alias("product_price"),
        "contains_fruit", "contains_veggies", "contains_nuts", "contains_caffeine",
        F.col("price").alias("purchase_price"), F.col("quantity").alias("purchase_quantity"),
        "is_member", "member_discount", "add_supplements", "supplement_price", "total_purchase")


def _version_side(products: DataFrame, *extra: str) -> DataFrame:
    """Product attributes for joining; the version price is renamed to keep the line's own."""
    return products.select("product_id", *extra, "category", "item", "size", "cogs",
                           F.col("price").alias("v_price"), "contains_fruit", "contains_veggies",
                           "contains_nuts", "contains_caffeine")


def enrich_purchases(purchases: DataFrame, versions: DataFrame, how: str = "inner",
                     keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Each purchase line with the attributes of its product's current version.

    ``how="inner"`` drops lines of unknown products, ``how="left"`` keeps them
    with null attributes.  A product published many times still matches once.
    """
    current = _version_side(latest_products(versions))
    joined = purchases.join(current, "product_id", how)
    return _shape_enriched(joined, list(keep))


def orphan_purchases(purchases: DataFrame, versions: DataFrame) -> DataFrame:
    """Lines whose product_id matches no product version (exact text comparison)."""
    known = versions.select("product_id").distinct()
    return purchases.join(known, "product_id", "left_anti")


def _day(col: str) -> F.Column:
    return F.floor(F.unix_micros(col) / F.lit(MICROS_PER_DAY)).cast("bigint")


def version_intervals(versions: DataFrame) -> DataFrame:
    """Each version with ``valid_to``, the next version's time (null for the current one).

    A version superseded at the same instant gets an empty interval.  The
    next version is found two-level, by day blocks, so a product with very
    many versions is still spread over many tasks.
    """
    out = neighbours_per_key(versions, ["product_id"], VERSION_ORDER, _day("event_time"), ["event_time"])
    return out.withColumnRenamed("next_event_time", "valid_to").drop("prev_event_time", "is_first")


def enrich_as_of(purchases: DataFrame, versions: DataFrame,
                 keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Each purchase line with the product version in force at the time of sale.

    The version with the greatest event_time at or before transaction_time
    applies (ties to the greater partition, then offset).  Lines before a
    product's first version, or of unknown products, give no row.

    Plan: lines at or after the current version join it on product_id alone
    (one row per product).  Older lines join the closed intervals on
    ``(product_id, day)``, each interval listed under every UTC day it
    overlaps, so a line meets only the few versions alive on its day.
    """
    return enrich_in_intervals(purchases, version_intervals(versions), keep)


def enrich_in_intervals(purchases: DataFrame, iv: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """:func:`enrich_as_of` with versions that already have their ``valid_to``."""
    line_keep = list(keep)
    current = iv.where(F.col("valid_to").isNull())
    closed = iv.where(F.col("valid_to").isNotNull() & (F.col("valid_to") > F.col("event_time")))

    lines = purchases
    cur = _version_side(current.withColumnRenamed("event_time", "version_time"), "version_time")
    at_current = lines.join(cur, "product_id") \
        .where(F.col("transaction_time") >= F.col("version_time"))

    day = F.floor(F.unix_micros("version_time") / F.lit(MICROS_PER_DAY)).cast("int")
    end_day = F.floor((F.unix_micros("valid_to") - F.lit(1)) / F.lit(MICROS_PER_DAY)).cast("int")
    closed_days = _version_side(
        closed.withColumnRenamed("event_time", "version_time")
        .withColumn("_day", F.explode(F.sequence(day, end_day))),
        "version_time", "valid_to", "_day")
    line_day = F.floor(F.unix_micros("transaction_time") / F.lit(MICROS_PER_DAY)).cast("int")
    older = lines.withColumn("_day", line_day).join(closed_days, ["product_id", "_day"]) \
        .where((F.col("transaction_time") >= F.col("version_time"))
               & (F.col("transaction_time") < F.col("valid_to"))).drop("_day", "valid_to")
    both = at_current.unionByName(older)
    return _shape_enriched(both, line_keep + ["version_time"])


def price_change_history(versions: DataFrame) -> DataFrame:
    """Every change of price or cogs between consecutive versions of a product.

    Nulls compare as values: null equals null and differs from a number.
    The first version of a product gives no row.
    """
    slim = versions.select("partition", "offset", "product_id", "event_time", "price", "cogs")
    out = neighbours_per_key(slim, ["product_id"], VERSION_ORDER, _day("event_time"), ["price", "cogs"])
    changed = ~F.col("prev_price").eqNullSafe(F.col("price")) | ~F.col("prev_cogs").eqNullSafe(F.col("cogs"))
    return out.where(~F.col("is_first") & changed).select(
        "partition", "offset", "product_id", "event_time",
        F.col("prev_price").alias("old_price"), F.col("price").alias("new_price"),
        F.col("prev_cogs").alias("old_cogs"), F.col("cogs").alias("new_cogs"))
