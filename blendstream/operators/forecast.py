"""Forecast daily demand per product from its past sales.

The model is two small tables: each product's ``rate``, its units on an average day, and
a ``factor`` for each weekday, learned from the whole shop.  A product's rate weighs the
days since its first sale by their factors, so it is fair to one that was launched
mid-week.  Single products sell too few units a day to have weekday patterns of their own.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blendstream.functions.columns import utc_date

FORECAST_DAYS = 7


class DemandModel(NamedTuple):
    """``rates`` (product_id, rate) and ``weekdays`` (weekday from 0 for Monday, factor)."""

    rates: DataFrame
    weekdays: DataFrame


def daily_units(purchases: DataFrame) -> DataFrame:
    """Units sold per product and UTC day."""
    return purchases.groupBy("product_id", utc_date("transaction_time").alias("day")).agg(F.sum("quantity").alias("units"))


def fit_demand(units: DataFrame, cut: str) -> DemandModel:
    """Learn from the days before ``cut`` (a date); later days are never read."""
    past = units.where(F.col("day") < F.lit(cut).cast("date"))
    # One row per day of history from here on, whatever is sold.
    span = past.agg(F.min("day").alias("first")).where(F.col("first").isNotNull())
    days = span.select(F.explode(F.sequence("first", F.date_sub(F.lit(cut).cast("date"), 1))).alias("day"))
    sold = days.join(past.groupBy("day").agg(F.sum("units").alias("units")), "day", "left").na.fill(0, ["units"]) \
        .withColumn("weekday", F.weekday("day"))
    factor = F.try_divide(F.avg("units").over(Window.partitionBy("weekday")), F.avg("units").over(Window.partitionBy()))
    rated = sold.withColumn("factor", F.coalesce(factor, F.lit(1.0)))
    since = rated.select("day", F.sum("factor").over(Window.orderBy(F.desc("day"))).alias("weight"))
    products = past.groupBy("product_id").agg(F.sum("units").alias("units"), F.min("day").alias("day"))
    rates = products.join(F.broadcast(since), "day").select(
        "product_id", F.greatest(F.coalesce(F.try_divide("units", "weight"), F.lit(0.0)), F.lit(0.0)).alias("rate"))
    return DemandModel(rates, rated.select("weekday", "factor").distinct())


def forecast_demand(model: DemandModel, units: DataFrame, cut: str, days: int = FORECAST_DAYS) -> DataFrame:
    """Units expected per known product on each of the ``days`` from ``cut`` on, beside those in ``units``."""
    start = F.lit(cut).cast("date")
    ahead = model.rates.withColumn("day", F.explode(F.sequence(start, F.date_add(start, days - 1)))) \
        .withColumn("weekday", F.weekday("day"))
    # Seven rows; a weekday that the history lacks counts as an average one.
    expected = ahead.join(F.broadcast(model.weekdays), "weekday", "left")
    later = units.where((F.col("day") >= start) & (F.col("day") < F.date_add(start, days)))
    return expected.join(later, ["product_id", "day"], "left").select(
        "product_id", "day", (F.col("rate") * F.coalesce("factor", F.lit(1.0))).alias("predicted_units"),
        F.coalesce("units", F.lit(0)).cast("bigint").alias("actual_units"))


def forecast_errors(forecast: DataFrame, units: DataFrame) -> DataFrame:
    """Mean squared error of the forecast and of the plain guess, the units of the same weekday a week earlier."""
    week_before = units.select("product_id", F.date_add("day", 7).alias("day"), F.col("units").alias("guess"))
    error = lambda guess: F.avg(F.pow(guess - F.col("actual_units"), F.lit(2))).alias
    return forecast.join(week_before, ["product_id", "day"], "left").agg(
        error(F.col("predicted_units"))("forecast_error"), error(F.coalesce("guess", F.lit(0)))("plain_error"))
