"""Connector options, SQL over the shop tables, and the window form of the flagship report."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from blendstream.operators import decode, encode, reports
from blendstream.operators.ordered import first_per_key
from blendstream.plans import batch, table_sql, tables
from blendstream.schemas import PURCHASE_COLUMNS
from blendstream.sources import exports
from blendstream.sources.topics import KafkaSource, kafka_options, read_topic, stream_topic, to_messages, write_topic
from tests.helpers import messages, row_set


def test_kafka_options_plaintext_and_scram():
    assert kafka_options(KafkaSource("b:9092")) == {"kafka.bootstrap.servers": "b:9092"}
    # Made-up credentials for the test.
    opts = kafka_options(KafkaSource("b:9096", "sasl_scram", "shop-user", "not-a-real-secret"))
    assert opts["kafka.security.protocol"] == "SASL_SSL"
    assert opts["kafka.sasl.mechanism"] == "SCRAM-SHA-512"
    assert 'username="shop-user"' in opts["kafka.sasl.jaas.config"]
    with pytest.raises(ValueError):
        kafka_options(KafkaSource("b:9096", "sasl_scram"))
    with pytest.raises(ValueError):
        kafka_options(KafkaSource("b:9096", "kerberos"))


@pytest.mark.parametrize("sql,job", [
    (table_sql.CATALOG_SUMMARY_SQL, batch.catalog_summary),
    (table_sql.PRODUCT_SALES_STATS_SQL, batch.product_sales_stats),
    (table_sql.ENRICHED_PRODUCT_SALES_SQL, batch.enriched_product_sales),
])
def test_sql_reports_equal_jobs(spark, sf001, sql, job):
    got = table_sql.run_sql(spark, sf001, sql).collect()
    assert got == job(spark, sf001).collect()


def test_window_form_of_product_sales_agrees(spark, sf001):
    lines = tables.purchases(spark, sf001)
    ranked = reports.product_line_ranks(lines)
    totals = reports.lines_with_product_totals(lines)
    joined = ranked.join(totals.select("partition", "offset", "product_quantity", "product_sales"),
                         ["partition", "offset"])
    first = joined.where(F.col("line_rank") == 1).select(
        "product_id", F.col("product_sales").alias("sales"), F.col("product_quantity").alias("quantity"))
    assert row_set(first.collect()) == row_set(reports.product_sales(lines).collect())
    by_key = first_per_key(joined.select("product_id", "line_rank", "product_sales", "product_quantity"),
                           ["product_id"], ["line_rank"])
    assert by_key.where(F.col("line_rank") != 1).count() == 0
    assert by_key.count() == first.count()


def test_a_folder_reads_alike_by_path_and_uri(spark, scratch_dir):
    made = messages(spark, ["{}"] * 5).unionByName(messages(spark, ["{}"] * 3, topic="shop.restocks"))
    made.repartition(3).write.parquet(f"{scratch_dir}/log.parquet")
    for place in (f"{scratch_dir}/log.parquet", f"file://{scratch_dir}/log.parquet"):
        assert read_topic(spark, place, "shop.purchases").count() == 5
        assert read_topic(spark, place, ["shop.purchases", "shop.restocks"]).count() == 8
        query = stream_topic(spark, place, "shop.purchases").writeStream.format("memory") \
            .queryName("by_place").trigger(availableNow=True).start()
        query.awaitTermination()
        assert spark.table("by_place").count() == 5
    with pytest.raises(AnalysisException):
        read_topic(spark, f"file://{scratch_dir}/none.parquet", "shop.purchases")
    with pytest.raises(AnalysisException):
        stream_topic(spark, f"file://{scratch_dir}/none.parquet", "shop.purchases")


def test_published_purchases_read_back(spark, sf001, scratch_dir):
    lines = tables.purchases(spark, sf001)
    texts = encode.encode_purchase_messages(lines)
    write_topic(to_messages(texts, "shop.purchases", F.col("value")), f"{scratch_dir}/topic")
    write_topic(to_messages(texts, "shop.purchases", F.col("value")), f"{scratch_dir}/topic", first_offset=10**9)
    log = read_topic(spark, f"{scratch_dir}/topic", "shop.purchases")
    published = decode.decode_purchases(log).select(PURCHASE_COLUMNS)
    assert row_set(published.collect()) == row_set(lines.unionAll(lines).select(PURCHASE_COLUMNS).collect())
    first = log.where("offset < 1000000000").groupBy("partition").agg(F.min("offset"), F.max("offset") - F.count("offset")).collect()
    assert all(r[1:] == (0, -1) for r in first)


def test_export_bodies_must_be_one_whole_array(spark):
    """The broken files are made up for this test."""
    bodies = ['[{"a": 1}]', '\n\t[{"a": 1}]', '[{"a": 1}]] junk', '[{"a": 1}] junk', '[{"a": 1}', '{"a": 1}']
    rows = spark.createDataFrame([(i, str(i), b) for i, b in enumerate(bodies)], "export_id long, file_name string, body string")
    assert sorted(r["export_id"] for r in exports.export_rejects(rows).collect()) == [2, 3, 4, 5]
