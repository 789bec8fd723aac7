"""Approximate aggregates stay within their stated error of exact answers; rank laws hold."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from blendstream.operators import baskets, delivery, reports
from blendstream.plans import tables


def _rank_ok(values: list[float], got: float, q: float, tol: float = 0.01) -> bool:
    """``got`` is a group value whose rank fraction is within ``tol`` of ``q``."""
    n = len(values)
    s = sorted(values)
    positions = [i + 1 for i, v in enumerate(s) if v == got]
    return bool(positions) and any(abs(p / n - q) <= tol or abs((p - 1) / n - q) <= tol for p in positions)


def test_basket_value_quantiles(spark, sf001):
    summary = baskets.basket_summary(tables.purchases(spark, sf001))
    got = {r["day"]: r for r in baskets.basket_value_quantiles(summary).collect()}
    exact = {}
    for r in summary.select(F.to_date("first_time").alias("day"), "basket_total").collect():
        exact.setdefault(r["day"], []).append(float(r["basket_total"]))
    assert set(got) == set(exact)
    for day, values in exact.items():
        assert got[day]["baskets"] == len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(values, got[day][col], q), (day, col)


def test_delivery_delay_profile(spark, sf001):
    lines = tables.purchases(spark, sf001, keep_timestamp=True)
    got = {r["day"]: r for r in delivery.delivery_delay_profile(lines).collect()}
    exact = {}
    for r in lines.select("timestamp", "transaction_time").collect():
        exact.setdefault(r["transaction_time"].date(), []).append(
            (r["timestamp"] - r["transaction_time"]) / dt.timedelta(seconds=1))
    for day, values in exact.items():
        assert got[day]["lines"] == len(values)
        for q, col in ((0.5, "p50_s"), (0.95, "p95_s"), (0.99, "p99_s")):
            assert _rank_ok(values, got[day][col], q), (day, col)


def test_approx_distinct_baskets(spark, sf001):
    lines = tables.purchases(spark, sf001)
    got = {(r["product_id"], r["day"]): r for r in baskets.approx_distinct_baskets(lines).collect()}
    exact = lines.groupBy("product_id", F.to_date("transaction_time").alias("day")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("transaction_id").alias("baskets")).collect()
    assert len(got) == len(exact)
    for r in exact:
        g = got[(r["product_id"], r["day"])]
        assert g["lines"] == r["lines"]
        allowed = 1 if r["baskets"] < 20 else math.ceil(0.05 * r["baskets"])
        assert abs(g["baskets"] - r["baskets"]) <= allowed


def test_product_line_rank_laws(spark, sf001):
    ranked = reports.product_line_ranks(tables.purchases(spark, sf001)).collect()
    per = {}
    for r in ranked:
        per.setdefault(r["product_id"], []).append((r["line_rank"], r["total_purchase"]))
    for product, pairs in per.items():
        pairs.sort()
        assert [p for p, _ in pairs] == list(range(1, len(pairs) + 1)), product
        totals = [t for _, t in pairs]
        assert totals == sorted(totals), product
