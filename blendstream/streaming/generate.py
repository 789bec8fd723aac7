"""Synthetic sales as a live stream: purchases at a fixed rate, restocks from stock state.

Transactions come from the ``rate-micro-batch`` source: each micro-batch
adds a fixed number of transaction indexes, spaced evenly in event time.
Each index is turned into priced lines with exactly the batch generator's
draws (so a stream and a batch run with the same seed agree), and restocks
come from the stateful restock operator over the generated lines.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blendstream.functions.columns import parse_time_text
from blendstream.operators import generate
from blendstream.streaming.restocks import stream_restocks


@dataclass(frozen=True)
class SalesStream:
    """The two streams of a generated shop: purchase lines and restock events."""

    purchases: DataFrame
    restocks: DataFrame


def transaction_stream(spark: SparkSession, model: generate.SalesModel, rows_per_batch: int,
                       seconds_per_batch: int = 60, partitions: int | None = None) -> DataFrame:
    """A stream of transaction indexes with event times at a fixed rate from ``model.start``."""
    reader = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", rows_per_batch) \
        .option("advanceMillisPerBatch", seconds_per_batch * 1000)
    if partitions:
        reader = reader.option("numPartitions", partitions)
    spacing_us = seconds_per_batch * 1_000_000 // max(rows_per_batch, 1)
    start = parse_time_text(F.lit(model.start))
    return reader.load().select(
        F.col("value").alias("txn_index"),
        F.timestamp_add("MICROSECOND", F.col("value") * F.lit(spacing_us), start).alias("transaction_time"))


def generate_sales_stream(spark: SparkSession, products: DataFrame, model: generate.SalesModel,
                          rows_per_batch: int, seconds_per_batch: int = 60,
                          partitions: int | None = None) -> SalesStream:
    """Generated purchase lines and their restock events as two streaming DataFrames.

    ``products`` are typed catalog product lines (static).  Stock starts at
    each product's catalog inventory and is kept as streaming state.
    """
    txns = transaction_stream(spark, model, rows_per_batch, seconds_per_batch, partitions)
    lines = generate.priced_lines(txns, products, model)
    ledger_lines = generate.as_ledger_lines(lines)
    restocks = stream_restocks(ledger_lines, generate.opening_stock_from_catalog(products))
    return SalesStream(lines.drop("txn_index", "line_no"), restocks)
