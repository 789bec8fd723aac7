"""Streaming jobs over several micro-batches with a restart equal their batch counterparts."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from blendstream.operators import decode, reports, versions
from blendstream.plans import tables
from blendstream.sources.topics import messages_once, stream_topic
from blendstream.streaming import jobs, restocks
from tests.helpers import row_set


def _split_topic(spark, sf001, scratch, parts=3):
    """The purchases table re-landed as several files, arrival order kept, one per micro-batch."""
    msgs = tables.purchase_messages(spark, sf001)
    folder = f"{scratch}/purchases"
    bucket = F.ntile(parts).over(Window.orderBy("timestamp", "partition", "offset"))
    staged = msgs.withColumn("_part", bucket)
    for i in range(1, parts + 1):
        staged.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/part={i:02d}")
    return folder


def _stream(spark, folder):
    return stream_topic(spark, folder + "/*", "shop.purchases", max_files_per_trigger=1)


def test_running_totals_survive_restart(spark, sf001, scratch_dir):
    folder = _split_topic(spark, sf001, scratch_dir)
    ck, out = f"{scratch_dir}/ck", f"{scratch_dir}/out"
    for _ in range(2):
        q = jobs.running_totals_report(_stream(spark, folder), out, ck, available_now=True, show_rows=0)
        q.awaitTermination()
    got = {r["product_id"]: r["_sales"] for r in jobs.latest_snapshot(spark, out).collect()}
    expected = {r["product_id"]: r["sales"] for r in reports.product_sales(tables.purchases(spark, sf001)).collect()}
    assert got == expected


def test_restocks_read_each_arrived_line_once(spark, scratch_dir):
    """Decoding the messages is most of the work, and the ledger needs the lines several times."""
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    times = ", ".join(f"{c} timestamp" for c in ("timestamp", "transaction_time"))
    schema = f"partition int, offset long, {times}, product_id string, quantity int"
    rows = spark.range(20).selectExpr("0 partition", "id offset", "timestamp_seconds(id) timestamp", "timestamp_seconds(id) transaction_time",
                                      "'P1' product_id", "1 quantity")
    rows.write.parquet(f"{scratch_dir}/lines")
    lines = spark.readStream.schema(schema).parquet(f"{scratch_dir}/lines").mapInArrow(count, schema)
    opening = spark.createDataFrame([("P1", 12)], "product_id string, opening_level long")
    restocks.replay_arrivals(lines, opening, f"{scratch_dir}/out", f"{scratch_dir}/ck", available_now=True).awaitTermination()
    assert seen.value == 20
    assert [r["existing_level"] for r in restocks.read_restocks(spark, f"{scratch_dir}/out").orderBy("offset").collect()] == [10, 10]


def test_ingested_table_has_each_message_once(spark, sf001, scratch_dir):
    folder = _split_topic(spark, sf001, scratch_dir)
    spec = jobs.TableSpec("purchases_test", jobs.PURCHASES_TABLE_COLUMNS, "transaction_time", f"{scratch_dir}/table")
    for _ in range(2):
        jobs.ingest_purchases(_stream(spark, folder), spec, f"{scratch_dir}/ck", available_now=True).awaitTermination()
    table = jobs.read_table_folder(spark, spec)
    expected = tables.purchases(spark, sf001).select(*jobs.PURCHASES_TABLE_COLUMNS)
    assert row_set(table.collect()) == row_set(expected.collect())


def test_minute_rollup_stream_with_compaction(spark, sf001, scratch_dir):
    folder = _split_topic(spark, sf001, scratch_dir)
    product_versions = tables.versions(spark, sf001)
    path, ck = f"{scratch_dir}/rollup", f"{scratch_dir}/ck"
    expected = row_set(reports.minute_rollup(versions.enrich_purchases(
        tables.purchases(spark, sf001), product_versions)).collect())
    first = jobs.minute_rollup_stream(_stream(spark, folder), product_versions, path, ck, available_now=True)
    first.awaitTermination()
    assert row_set(jobs.read_rollup(spark, path).collect()) == expected
    assert jobs.compact_rollup(spark, path) is not None
    assert row_set(jobs.read_rollup(spark, path).collect()) == expected
    # A restart adds nothing new, and the compacted rollup still reads the same.
    jobs.minute_rollup_stream(_stream(spark, folder), product_versions, path, ck, available_now=True) \
        .awaitTermination()
    assert row_set(jobs.read_rollup(spark, path).collect()) == expected


def test_messages_are_remembered_in_bits(spark, scratch_dir):
    """A million made-up messages in order, each tenth landed twice and some weeks late."""
    made = spark.range(1_000_000).selectExpr("'shop.purchases' topic", "0 partition", "id offset", "timestamp_seconds(id) timestamp",
                                             "cast(null as binary) key", "cast(cast(id as string) as binary) value")
    made.where("offset <> 77").write.parquet(f"{scratch_dir}/log/a")
    made.where("offset % 10 = 7").unionAll(made.where("offset < 100")).write.parquet(f"{scratch_dir}/log/b")
    query = messages_once(_stream(spark, f"{scratch_dir}/log")).writeStream.format("parquet").option("path", f"{scratch_dir}/once") \
        .option("checkpointLocation", f"{scratch_dir}/ck").trigger(availableNow=True).start()
    query.awaitTermination()
    rows = spark.read.parquet(f"{scratch_dir}/once")
    assert rows.count() == rows.select("offset").distinct().count() == 1_000_000
    assert rows.where("cast(offset as string) <> cast(value as string)").isEmpty()
    assert query.lastProgress.stateOperators[0].memoryUsedBytes < 1_000_000
