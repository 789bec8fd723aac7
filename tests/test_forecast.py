"""The demand forecast against last week's figures, and its blindness to the future."""

from __future__ import annotations

import datetime as dt

import pytest

from blendstream.operators import forecast
from blendstream.plans import tables

CUT = "2026-03-23"


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_forecast_beats_last_week(spark, data_dir, scale):
    units = forecast.daily_units(tables.purchases(spark, f"{data_dir}/{scale}"))
    rows = forecast.forecast_demand(forecast.fit_demand(units, CUT), units, CUT)
    errors = forecast.forecast_errors(rows, units).first()
    assert errors["forecast_error"] <= errors["plain_error"]
    known = units.where(f"day < '{CUT}'").select("product_id").distinct().count()
    assert rows.count() == 7 * known and rows.where("predicted_units is null or not predicted_units >= 0").isEmpty()


def test_later_sales_never_change_a_forecast(spark):
    """Made-up units: A sells 2 a day and 4 on Sundays; B is new on the last Saturday before the cut."""
    start = dt.date(2026, 3, 2)
    days = [start + dt.timedelta(days=i) for i in range(21)]
    past = [("A", d, 4 if d.weekday() == 6 else 2) for d in days] + [("B", dt.date(2026, 3, 21), 3)]
    later = [("A", dt.date(2026, 3, 23), 50), ("C", dt.date(2026, 3, 24), 5), ("A", dt.date(2026, 4, 1), 9)]
    schema = "product_id string, day date, units long"
    forecasts = []
    for rows in (past, past + later):
        units = spark.createDataFrame(rows, schema)
        found = forecast.forecast_demand(forecast.fit_demand(units, CUT), units, CUT).orderBy("product_id", "day").collect()
        forecasts.append([(r["product_id"], r["day"], round(r["predicted_units"], 9)) for r in found])
    assert forecasts[0] == forecasts[1] and {r[0] for r in forecasts[0]} == {"A", "B"}
    a = [r[2] for r in forecasts[0] if r[0] == "A"]
    assert a[6] > 1.8 * a[0] and abs(sum(a) - 16) < 0.5
    nothing = spark.createDataFrame([], schema)
    assert forecast.forecast_demand(forecast.fit_demand(nothing, CUT), nothing, CUT).isEmpty()
