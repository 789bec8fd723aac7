"""Late data in the three output modes, and the current-products merge under replays."""

from __future__ import annotations

import datetime as dt
import json
import os
from decimal import Decimal

from pyspark.sql import functions as F

from blendstream.operators import decode, versions
from blendstream.plans import tables
from blendstream.sources.topics import stream_topic
from blendstream.streaming import jobs
from tests.helpers import messages, row_set


def _purchase(time: str, value: int) -> str:
    return json.dumps({"transaction_time": time, "transaction_id": time, "product_id": "P", "price": value,
                       "quantity": 1, "total_purchase": value})


def _land(spark, folder, batches):
    """Each batch of (sale time, value) lands as its own file, arriving a minute apart."""
    offset = 0
    for i, batch in enumerate(batches):
        payloads = [_purchase(t, v) for t, v in batch]
        stamps = [dt.datetime(2026, 3, 2, 12, 0) + dt.timedelta(minutes=i)] * len(payloads)
        df = messages(spark, payloads, timestamps=stamps).withColumn("offset", F.col("offset") + offset)
        offset += len(payloads)
        df.coalesce(1).write.parquet(f"{folder}/batch={i:02d}")


def _run(spark, folder, sales, mode, scratch):
    q = sales.writeStream.outputMode(mode).format("memory").queryName(f"late_{mode}") \
        .option("checkpointLocation", f"{scratch}/ck-{mode}").trigger(availableNow=True).start()
    q.awaitTermination()
    return [(r["start"].strftime("%H:%M"), int(r["sales"])) for r in spark.table(f"late_{mode}").collect()]


def test_upsert_ignores_batch_split_and_replays(spark, sf001, scratch_dir):
    msgs = tables.product_messages(spark, sf001)
    folder = f"{scratch_dir}/products"
    # Land the topic in reverse arrival order as three files, the last one repeated.
    parts = msgs.withColumn("_p", F.pmod(F.col("offset"), F.lit(3)))
    for i in range(3):
        parts.where(F.col("_p") == 2 - i).drop("_p").coalesce(1).write.parquet(f"{folder}/part={i}")
    parts.where(F.col("_p") == 0).drop("_p").coalesce(1).write.parquet(f"{folder}/part=3")
    for _ in range(2):
        jobs.upsert_current_products(stream_topic(spark, folder + "/*", "shop.products", max_files_per_trigger=1),
                                     f"{scratch_dir}/table", f"{scratch_dir}/ck", available_now=True).awaitTermination()
    got = jobs.current_products(spark, f"{scratch_dir}/table").select(*versions.PRODUCT_COLUMNS).collect()
    expected = versions.latest_products(tables.versions(spark, sf001)).select(*versions.PRODUCT_COLUMNS).collect()
    assert row_set(got) == row_set(expected)

    # One more version of one product rewrites one part.
    newer = json.dumps({"event_time": "2026-04-01 00:00:00", "product_id": "GB03", "item": "made up"})
    messages(spark, [newer], "shop.products").withColumn("offset", F.lit(10**6).cast("long")).write.parquet(f"{folder}/part=4")
    jobs.upsert_current_products(stream_topic(spark, folder + "/*", "shop.products", max_files_per_trigger=1),
                                 f"{scratch_dir}/table", f"{scratch_dir}/ck", available_now=True).awaitTermination()
    table = jobs.current_products(spark, f"{scratch_dir}/table")
    assert [r["item"] for r in table.where("product_id = 'GB03'").collect()] == ["made up"] and table.count() == len(expected)
    last = sorted(os.listdir(f"{scratch_dir}/table/parts"))[-1]
    assert len([f for f in os.listdir(f"{scratch_dir}/table/parts/{last}") if f.startswith("part=")]) == 1
