"""The sales warehouse: totals, repeated and interrupted loads, and single days loaded again."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from blendstream.functions.columns import utc_date
from blendstream.operators import versions, warehouse
from blendstream.plans import tables
from tests.helpers import row_set


def _contents(spark, root):
    return {t: row_set(warehouse.read_warehouse(spark, root, t).collect()) for t in [*warehouse.TABLES, "product_versions"]}


def test_loads_are_complete_repeatable_and_all_or_nothing(spark, sf001, scratch_dir, monkeypatch):
    purchases, products = tables.purchase_messages(spark, sf001), tables.product_messages(spark, sf001)
    root = f"{scratch_dir}/warehouse"
    assert all(not rows for rows in _contents(spark, root).values())
    warehouse.load_warehouse(purchases, products, root)
    first = _contents(spark, root)
    expected = versions.enrich_as_of(tables.purchases(spark, sf001), tables.versions(spark, sf001))
    sales = warehouse.read_warehouse(spark, root, "sales")
    assert row_set(sales.select(expected.columns).collect()) == row_set(expected.collect())
    assert sales.where(F.col("sale_day") != utc_date("transaction_time")).isEmpty()

    # A load that stops before its last step leaves everything as it was.
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        def stop(*_):
            raise RuntimeError("stopped half-way")
        patch.setattr(warehouse, "_commit", stop)
        warehouse.load_warehouse(purchases.limit(50), products, root)
    assert _contents(spark, root) == first

    # Loading everything again, or one day again, changes nothing.
    warehouse.load_warehouse(purchases, products, root)
    warehouse.load_warehouse(purchases.where(utc_date("timestamp") == F.lit(dt.date(2026, 3, 9))), products, root)
    assert _contents(spark, root) == first


def test_tables_that_do_not_add_up_are_not_published(spark, sf001, scratch_dir, monkeypatch):
    enrich = versions.enrich_in_intervals
    monkeypatch.setattr(versions, "enrich_in_intervals", lambda *a, **k: enrich(*a, **k).where("offset % 7 > 0"))
    with pytest.raises(ValueError, match="add up"):
        warehouse.load_warehouse(tables.purchase_messages(spark, sf001), tables.product_messages(spark, sf001), scratch_dir)
    assert warehouse.read_warehouse(spark, scratch_dir, "sales").isEmpty()
