"""Sales reports over purchase lines: per product, per day, per hour, per category.

All are ``groupBy`` aggregates, so Spark pre-aggregates on the map side and a
hot product costs one partial row per task, not a skewed shuffle.  Money sums
are exact decimals; means are exact sums over counts, rounded half up.
Sorting is a separate, final step (:func:`leaderboard`), so the same
aggregates serve streams, where sorting is only possible in complete mode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blendstream.functions.columns import (
    epoch_minutes, exact_mean, format_amount, format_count, parse_amount, utc_date, utc_hour,
)
from blendstream.operators.ordered import positions_by_value, top_k_per_group
from blendstream.operators.versions import latest_products


def product_sales(purchases: DataFrame) -> DataFrame:
    """Revenue (``sales``) and units (``quantity``) per product_id; unknown ids included."""
    return purchases.groupBy("product_id").agg(
        F.sum("total_purchase").alias("sales"),
        F.sum("quantity").cast("bigint").alias("quantity"))


def leaderboard(sales: DataFrame, n: int | None = None, measure: str = "sales") -> DataFrame:
    """Best seller first (ties by product_id); with ``n``, only the first ``n`` rows."""
    ordered = sales.orderBy(F.col(measure).desc(), F.col("product_id").asc())
    return ordered.limit(n) if n is not None else ordered


def format_report(sales: DataFrame, units: str = "quantity", units_as: str = "quantity") -> DataFrame:
    """Measures as display text: ``1,234.50`` for money and ``12,345`` for units.

    Keeps a hidden numeric ``_sales`` sort key, because the text does not
    sort by value (``999.00`` would come after ``1,000.00``).
    """
    return sales.select("product_id", format_amount("sales").alias("sales"),
                        format_count(units).alias(units_as), F.col("sales").alias("_sales"))


def sort_formatted(df: DataFrame, col: str, descending: bool = True) -> DataFrame:
    """Order rows by the numeric value of display text such as ``1,234.50``.

    Text order would put ``999.00`` after ``1,000.00``; the value is read back
    exactly (no float rounding), then ties fall to ``product_id`` if present.
    """
    key = parse_amount(col)
    order = [key.desc() if descending else key.asc()]
    if "product_id" in df.columns:
        order.append(F.col("product_id").asc())
    return df.orderBy(*order)


def batch_product_sales(purchases: DataFrame) -> DataFrame:
    """The batch sales report: formatted revenue and units per product, best seller first."""
    report = format_report(product_sales(purchases))
    return report.orderBy(F.col("_sales").desc(), F.col("product_id").asc()).drop("_sales")


def top_products(purchases: DataFrame, k: int = 25) -> DataFrame:
    """The ``k`` best sellers by revenue with their rank (ties by product_id)."""
    best = leaderboard(product_sales(purchases), k)
    rank = F.row_number().over(Window.orderBy(F.col("sales").desc(), F.col("product_id").asc()))
    return best.select(rank.cast("int").alias("rank"), "product_id", "sales", "quantity")


def product_sales_stats(purchases: DataFrame) -> DataFrame:
    """Exact unit and revenue sums (scale 2, rounded once after summing) and mean line total."""
    agg = purchases.groupBy("product_id").agg(
        F.sum("quantity").alias("_q"), F.sum("total_purchase").alias("sales"),
        F.count(F.lit(1)).alias("_n"))
    return agg.select("product_id",
                      F.col("_q").cast("decimal(20,2)").alias("quantity"),
                      F.col("sales").cast("decimal(28,2)").alias("sales"),
                      exact_mean("sales", "_n").alias("avg_sale"))


def catalog_summary(versions: DataFrame) -> DataFrame:
    """One row over all product rows: count of ids, mean price, mean cost, mean gross profit."""
    agg = versions.agg(
        F.count("product_id").alias("product_count"),
        F.sum("price").alias("_sp"), F.count("price").alias("_np"),
        F.sum("cogs").alias("_sc"), F.count("cogs").alias("_nc"))
    avg_price = exact_mean("_sp", "_np").cast("decimal(16,6)")
    avg_cogs = exact_mean("_sc", "_nc").cast("decimal(16,6)")
    return agg.select(
        "product_count", avg_price.alias("avg_price"), avg_cogs.alias("avg_cogs"),
        (avg_price - avg_cogs).cast("decimal(17,6)").alias("avg_gross_profit"))


def enriched_product_sales(enriched: DataFrame) -> DataFrame:
    """Units and revenue per product id, name and category over enriched lines."""
    return enriched.groupBy("product_id", "product_name", "product_category").agg(
        F.sum("purchase_quantity").cast("bigint").alias("quantity"),
        F.sum("total_purchase").alias("sales"))


def minute_rollup(enriched: DataFrame) -> DataFrame:
    """Line count, units and revenue per product and epoch minute of the sale."""
    return enriched.groupBy("product_id", epoch_minutes("transaction_time").alias("minutes_since_epoch")) \
        .agg(F.count(F.lit(1)).alias("transaction_count"),
             F.sum("purchase_quantity").cast("bigint").alias("total_quantity"),
             F.sum("total_purchase").cast("decimal(28,2)").alias("total_purchases")) \
        .select("product_id", "transaction_count", "total_quantity", "total_purchases",
                "minutes_since_epoch")


def lines_with_product_totals(purchases: DataFrame) -> DataFrame:
    """Every line with its product's total units and revenue.

    An aggregate joined back on product_id rather than a whole-partition
    window, so a hot product is summed by partial aggregation.
    """
    totals = purchases.groupBy("product_id").agg(
        F.sum("quantity").cast("bigint").alias("product_quantity"),
        F.sum("total_purchase").alias("product_sales"))
    return purchases.join(totals, "product_id").select(
        "partition", "offset", "product_id", "quantity", "total_purchase",
        "product_quantity", "product_sales")


def product_line_ranks(purchases: DataFrame) -> DataFrame:
    """Number each product's lines 1, 2, ... by ascending line total; ties in any order."""
    ranked = positions_by_value(purchases.select("partition", "offset", "product_id", "total_purchase"),
                                ["product_id"], "total_purchase", ["partition", "offset"],
                                name="line_rank")
    return ranked.select("partition", "offset", "product_id", "total_purchase", "line_rank")


def with_category(purchases: DataFrame, versions: DataFrame) -> DataFrame:
    """Lines labelled with the category of their product's current version (inner join)."""
    current = latest_products(versions).select("product_id", "category")
    return purchases.join(current, "product_id")


def daily_category_sales(purchases: DataFrame, versions: DataFrame) -> DataFrame:
    """Lines, units and revenue per UTC day and product category."""
    return with_category(purchases, versions) \
        .groupBy(utc_date("transaction_time").alias("day"), "category") \
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("bigint").alias("units"),
             F.sum("total_purchase").cast("decimal(28,2)").alias("revenue"))


def _headline(grouped) -> DataFrame:
    return grouped.agg(F.count(F.lit(1)).alias("lines"),
                       F.count_distinct("transaction_id").alias("baskets"),
                       F.sum("quantity").cast("bigint").alias("units"),
                       F.sum("total_purchase").cast("decimal(28,2)").alias("revenue"))


def hourly_sales_profile(purchases: DataFrame) -> DataFrame:
    """Lines, distinct baskets, units and revenue per UTC hour of day."""
    return _headline(purchases.groupBy(utc_hour("transaction_time").alias("hour")))


def daily_sales_overview(purchases: DataFrame) -> DataFrame:
    """Daily lines, baskets, units, revenue and average basket value."""
    daily = _headline(purchases.groupBy(utc_date("transaction_time").alias("day")))
    return daily.withColumn("avg_basket", exact_mean("revenue", "baskets"))


def member_sales_split(purchases: DataFrame) -> DataFrame:
    """Lines, baskets, units, revenue and mean line value for members and other buyers."""
    member = F.coalesce(F.col("is_member"), F.lit(False))
    split = _headline(purchases.groupBy(member.alias("member")))
    return split.withColumn("avg_line", exact_mean("revenue", "lines"))


def supplement_attach_rate(purchases: DataFrame, versions: DataFrame) -> DataFrame:
    """Share of lines adding a supplement per category, with supplement units and revenue."""
    added = F.coalesce(F.col("add_supplements"), F.lit(False))
    supp_value = F.col("quantity").cast("decimal(10,0)") * F.coalesce(
        F.col("supplement_price"), F.lit(0).cast("decimal(12,2)"))
    agg = with_category(purchases, versions).groupBy("category").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(added, 1)).alias("with_supplement"),
        F.sum(F.when(added, F.col("quantity"))).cast("bigint").alias("supplement_units"),
        F.sum(F.when(added, supp_value)).alias("_rev"))
    return agg.select(
        "category", "lines", "with_supplement",
        (F.col("with_supplement") / F.col("lines")).cast("double").alias("attach_rate"),
        F.coalesce("supplement_units", F.lit(0).cast("bigint")).alias("supplement_units"),
        F.coalesce(F.col("_rev"), F.lit(0)).cast("decimal(28,2)").alias("supplement_revenue"))


def product_gross_margin(as_of: DataFrame) -> DataFrame:
    """Revenue, cost of goods at the version in force, and margin per product.

    Lines whose version has no cost are left out.
    """
    costed = as_of.where(F.col("product_cogs").isNotNull())
    cost = F.col("purchase_quantity").cast("decimal(10,0)") * F.col("product_cogs")
    agg = costed.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("total_purchase").cast("decimal(28,2)").alias("revenue"),
        F.sum(cost).cast("decimal(28,2)").alias("cost"))
    return agg.withColumn("margin", (F.col("revenue") - F.col("cost")).cast("decimal(29,2)"))


def daily_running_revenue(purchases: DataFrame) -> DataFrame:
    """Each product's revenue per UTC day and its running total since its first day.

    The running sum runs over daily aggregates (one row per product and day),
    so even the hottest product's window holds only its number of days.
    """
    daily = purchases.groupBy("product_id", utc_date("transaction_time").alias("day")) \
        .agg(F.sum("total_purchase").cast("decimal(28,2)").alias("revenue"))
    w = Window.partitionBy("product_id").orderBy("day") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("cumulative_revenue", F.sum("revenue").over(w).cast("decimal(28,2)"))


def category_top_products(purchases: DataFrame, versions: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` best-selling products by revenue in each category."""
    per_product = with_category(purchases, versions).groupBy("category", "product_id").agg(
        F.sum("total_purchase").cast("decimal(28,2)").alias("revenue"),
        F.sum("quantity").cast("bigint").alias("units"))
    top = top_k_per_group(per_product, ["category"],
                          [F.col("revenue").desc(), F.col("product_id").asc()], k, ["product_id"])
    return top.select("category", "rank", "product_id", "revenue", "units")
