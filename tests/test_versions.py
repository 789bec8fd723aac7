"""Current and point-in-time product versions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from blendstream.operators.versions import enrich_as_of, enrich_purchases, latest_products, price_change_history

T0 = dt.datetime(2026, 3, 2, 5, 0, 0)
VERSION_SCHEMA = ("partition int, offset long, event_time timestamp, product_id string, category string, "
                  "item string, size string, cogs decimal(12,2), price decimal(12,2), inventory_level int, "
                  "contains_fruit boolean, contains_veggies boolean, contains_nuts boolean, "
                  "contains_caffeine boolean, propensity_to_buy long")
LINE_SCHEMA = ("partition int, offset long, transaction_time timestamp, transaction_id string, product_id string, "
               "price decimal(12,2), quantity int, is_member boolean, member_discount decimal(5,4), "
               "add_supplements boolean, supplement_price decimal(12,2), total_purchase decimal(18,2)")


def _versions(spark):
    from decimal import Decimal as D
    rows = [
        (0, 0, T0, "A", "Cat", "Alpha", "12 oz.", D("1.00"), D("5.00"), 10, True, False, False, False, 3),
        (0, 5, T0 + dt.timedelta(days=7), "A", "Cat", "Alpha", "12 oz.", D("1.10"), D("5.50"), 10, True, False, False, False, 3),
        # Published at the same instant twice: the greater offset wins.
        (0, 9, T0 + dt.timedelta(days=14), "A", "Cat", "Alpha", "12 oz.", D("1.20"), D("6.00"), 10, True, False, False, False, 3),
        (0, 10, T0 + dt.timedelta(days=14), "A", "Cat", "Alpha v2", "12 oz.", D("1.20"), D("6.50"), 10, True, False, False, False, 3),
        (1, 0, T0 + dt.timedelta(days=1), "B", "Cat", "Beta", None, None, D("4.00"), None, False, False, False, True, 5),
    ]
    return spark.createDataFrame(rows, VERSION_SCHEMA)


def _lines(spark, times_products):
    from decimal import Decimal as D
    rows = [(0, i, t, f"t{i}", p, D("5.00"), 1, None, None, None, None, D("5.00"))
            for i, (t, p) in enumerate(times_products)]
    return spark.createDataFrame(rows, LINE_SCHEMA)


def test_latest_and_changes(spark):
    latest = {r["product_id"]: r for r in latest_products(_versions(spark)).collect()}
    assert latest["A"]["item"] == "Alpha v2" and latest["A"]["offset"] == 10
    assert latest["B"]["size"] is None
    changes = [(r["offset"], str(r["old_price"]), str(r["new_price"]))
               for r in price_change_history(_versions(spark)).orderBy("offset").collect()]
    assert changes == [(5, "5.00", "5.50"), (9, "5.50", "6.00"), (10, "6.00", "6.50")]


def test_enrich_current_version_once(spark):
    lines = _lines(spark, [(T0, "A"), (T0, "B"), (T0, "a")])
    out = enrich_purchases(lines, _versions(spark)).collect()
    assert sorted((r["product_id"], r["product_name"]) for r in out) == [("A", "Alpha v2"), ("B", "Beta")]
    left = enrich_purchases(lines, _versions(spark), how="left").collect()
    assert len(left) == 3


def test_as_of_edges(spark):
    lines = _lines(spark, [
        (T0 - dt.timedelta(seconds=1), "A"),             # before the first version: no row
        (T0, "A"),                                        # exactly at the first version
        (T0 + dt.timedelta(days=7), "A"),                 # exactly at a new version
        (T0 + dt.timedelta(days=10), "A"),
        (T0 + dt.timedelta(days=14), "A"),                # two versions at this instant
        (T0 + dt.timedelta(days=30), "A"),
        (T0 + dt.timedelta(days=2), "B"),
        (T0 + dt.timedelta(days=2), "UNKNOWN"),
    ])
    out = {r["offset"]: (str(r["product_price"]), r["version_time"])
           for r in enrich_as_of(lines, _versions(spark)).collect()}
    assert set(out) == {1, 2, 3, 4, 5, 6}
    assert out[1][0] == "5.00" and out[2][0] == "5.50" and out[3][0] == "5.50"
    assert out[4][0] == "6.50" and out[5][0] == "6.50" and out[6][0] == "4.00"
