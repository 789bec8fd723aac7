"""The stock ledger against a plain row-by-row replay."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from blendstream.plans import batch
from tests.helpers import messages


def replay(opening, quantities, minimum=10, amount=15):
    level, out = opening, []
    for q in quantities:
        before = level
        after_sale = level - q
        restocked = after_sale <= minimum
        level = after_sale + amount if restocked else after_sale
        out.append((before, after_sale, restocked, level))
    return out


def _lines(spark, per_product, start=dt.datetime(2026, 3, 2, 8, 0, 0), step_seconds=7):
    rows, offset = [], 0
    for product, quantities in per_product.items():
        t = start
        for q in quantities:
            rows.append((0, offset, product, t, f"t{offset:06d}", q))
            offset += 1
            t += dt.timedelta(seconds=step_seconds)
    return spark.createDataFrame(rows, "partition int, offset long, product_id string, "
                                       "transaction_time timestamp, transaction_id string, quantity int")


@pytest.fixture()
def small_batches(spark):
    """Blocks then go on from one Arrow batch to the next."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_vectorised_replay_matches_recurrence():
    from blendstream.streaming.restocks import replay_levels
    rng = random.Random(11)
    for _ in range(200):
        opening = rng.randint(-20, 60)
        qs = [rng.choice([0, 1, 1, 2, 3, 8, 40]) for _ in range(rng.randint(0, 60))]
        after_sale, after, restocked = replay_levels(opening, qs, 10, 15)
        expected = replay(opening, qs)
        assert [(int(a), int(b), bool(c)) for a, b, c in zip(after_sale, after, restocked)] == \
            [(e[1], e[3], e[2]) for e in expected]
    # Negative quantities (returns) fall back to the plain recurrence.
    after_sale, after, restocked = replay_levels(12, [5, -10, 3], 10, 15)
    assert list(after) == [22, 32, 29] and list(restocked) == [True, False, False]


def test_reconciliation_of_landed_logs_shuffles_sales_once_by_block(spark, scratch_dir):
    """Made-up logs, with an unreadable message, a repeated one and a restock of a product without sales."""
    time = "2026-03-02 08:00:00"
    sale = {"transaction_time": time, "transaction_id": "a", "product_id": "P", "price": 1.5, "quantity": 5, "total_purchase": 7.5}
    restock = {"event_time": time, "product_id": "P", "existing_level": 9, "stock_quantity": 20, "new_level": 29}
    logs = {"product": ("shop.products", [{"event_time": time, "product_id": "P", "inventory_level": 14}]),
            "purchase": ("shop.purchases", [sale, None, {**sale, "product_id": None}]),
            "restock": ("shop.restocks", [restock, {**restock, "product_id": "UNSOLD"}])}
    for name, (topic, payloads) in logs.items():
        log = messages(spark, [json.dumps(p) if p else "{" for p in payloads], topic)
        log.unionAll(log.limit(1)).write.parquet(f"{scratch_dir}/{name}_messages.parquet")
    found = batch.restock_reconciliation(spark, scratch_dir)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert len([line for line in plan.splitlines() if "REPARTITION_BY_COL" in line and "block#" in line]) == 2
    assert sorted(map(tuple, found.collect())) == [("P", 1, 20, 1, 15, 5), ("UNSOLD", 1, 20, 0, 0, 20)]
