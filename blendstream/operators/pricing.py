"""Line pricing: member discount, supplement charge and the line total."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Default settings of the bar: club members get 10% off; a supplement costs 1.99 per unit.
CLUB_MEMBER_DISCOUNT = "0.10"
SUPPLEMENT_PRICE = "1.99"


def member_discount(is_member: Column, rate: str = CLUB_MEMBER_DISCOUNT) -> Column:
    """The configured rate for members, otherwise 0 (a null flag counts as false)."""
    return F.when(F.coalesce(is_member, F.lit(False)), F.lit(rate).cast("decimal(5,4)")) \
        .otherwise(F.lit(0).cast("decimal(5,4)"))


def supplement_price(add_supplements: Column, price: str = SUPPLEMENT_PRICE) -> Column:
    """The configured per-unit price if a supplement is added, otherwise 0."""
    return F.when(F.coalesce(add_supplements, F.lit(False)), F.lit(price).cast("decimal(12,2)")) \
        .otherwise(F.lit(0).cast("decimal(12,2)"))


def line_total(price: Column, quantity: Column, supplement: Column, discount: Column) -> Column:
    """``quantity x (price + supplement) x (1 - discount)``, exact, rounded half up to cents.

    The supplement is per unit and is discounted too.
    """
    gross = quantity.cast("decimal(10,0)") * (price + supplement)
    net = gross * (F.lit(1).cast("decimal(5,4)") - discount)
    return F.round(net, 2).cast("decimal(18,2)")


def price_lines(purchases: DataFrame, rate: str = CLUB_MEMBER_DISCOUNT,
                supplement: str = SUPPLEMENT_PRICE) -> DataFrame:
    """Reprice each line from its flags and check the stated total.

    Adds ``member_discount`` and ``supplement_price`` as implied by the flags,
    ``computed_total`` and ``total_matches``.
    """
    disc = member_discount(F.col("is_member"), rate)
    supp = supplement_price(F.col("add_supplements"), supplement)
    priced = purchases.withColumn("member_discount", disc).withColumn("supplement_price", supp)
    computed = line_total(F.col("price"), F.col("quantity"), F.col("supplement_price"),
                          F.col("member_discount"))
    return priced.withColumn("computed_total", computed) \
        .withColumn("total_matches", F.col("computed_total") == F.col("total_purchase"))
