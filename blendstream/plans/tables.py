"""Locating the input tables of a data folder.

A data folder holds one Parquet table per name: the raw message logs
``product_messages``, ``purchase_messages`` and ``restock_messages``, the
catalog file as ``catalog_rows`` and saved export files as
``purchase_exports``.  Each is called ``NAME.parquet``, a file or a folder of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blendstream.operators.decode import decode_products, decode_purchases, decode_restocks
from blendstream.sources.topics import PRODUCTS_TOPIC, PURCHASES_TOPIC, RESTOCKS_TOPIC, read_topic


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in ``folder``, a path or URI: ``NAME.parquet``, a file or a folder of files."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def purchase_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_topic(spark, table_path(folder, "purchase_messages"), PURCHASES_TOPIC)


def product_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_topic(spark, table_path(folder, "product_messages"), PRODUCTS_TOPIC)


def restock_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_topic(spark, table_path(folder, "restock_messages"), RESTOCKS_TOPIC)


def purchases(spark: SparkSession, folder: str, keep_timestamp: bool = False) -> DataFrame:
    """Valid purchase lines, each message once."""
    return decode_purchases(purchase_messages(spark, folder), keep_timestamp)


def versions(spark: SparkSession, folder: str) -> DataFrame:
    """Valid product versions, each message once."""
    return decode_products(product_messages(spark, folder))


def restocks(spark: SparkSession, folder: str) -> DataFrame:
    """Valid restock reports, each message once."""
    return decode_restocks(restock_messages(spark, folder))
