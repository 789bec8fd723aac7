"""Matching purchase lines by how often they occur, and auditing logs with gaps.  All rows are made up for these tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from blendstream.operators import decode, reconcile
from blendstream.schemas import PURCHASE_SCHEMA
from tests.helpers import messages

DAY = dt.datetime(2026, 3, 16, 9)


def _lines(spark, rows):
    """Purchase lines from (hours after the first day's start, product, membership)."""
    return spark.createDataFrame([(DAY + dt.timedelta(hours=h), "t", product, Decimal("5.00"), 1, member, None, None, None, Decimal("5.00"))
                                  for h, product, member in rows], PURCHASE_SCHEMA)


@pytest.fixture()
def sides(spark):
    topic = [(0, "A", True)] * 3 + [(0, "B", None)] + [(0, "C", True)] + [(48, "D", True)]
    exported = [(0, "A", True)] * 2 + [(0, "B", None)] * 2 + [(0, "B", True), (0, "E", False)]
    return _lines(spark, topic), _lines(spark, exported)


def test_only_differences_on_exported_days_are_listed(sides):
    rows = reconcile.reconcile_exports(*sides).collect()
    assert sorted((r["product_id"], r["topic_lines"], r["export_lines"]) for r in rows) == [
        ("A", 3, 2), ("B", 1, 3), ("C", 1, 0), ("E", 0, 1)]


def test_history_holds_the_greater_count_of_each_line(sides):
    history = reconcile.purchase_history(*sides)
    counts = reconcile.history_counts(history).collect()
    assert sorted((r["product_id"], r["lines"], r["from_exports"]) for r in counts) == [
        ("A", 3, 0), ("B", 3, 2), ("C", 1, 0), ("D", 1, 0), ("E", 1, 1)]
    # The topic's own lines keep all their fields.
    kept = Counter((r["product_id"], r["is_member"]) for r in history.where(~F.col("from_export")).collect())
    assert kept == Counter({("A", True): 3, ("B", None): 1, ("C", True): 1, ("D", True): 1})
    alone = reconcile.history_counts(reconcile.purchase_history(sides[0], sides[1].where("false"))).collect()
    assert sum(r["lines"] for r in alone) == 6 and all(r["from_exports"] == 0 for r in alone)


def test_audit_counts_gaps_repeats_and_junk(spark):
    good = '{"event_time": "2026-03-02 09:00:00", "product_id": "P"}'
    log = messages(spark, [good, "junk", good, None, good, good], "shop.products").where("offset <> 2")
    log = log.unionAll(log.where("offset in (1, 4)")).unionAll(log.withColumn("topic", F.lit("shop.other")))
    read = {"shop.products": decode.decode_products(log.where("topic = 'shop.products'"))}
    row, = reconcile.audit_logs(log, read).collect()
    assert tuple(row)[:-1] == ("shop.products", 0, 7, 5, 0, 5, 1, 2)
