"""Helpers for tests: build message tables from payloads and compare row sets."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from blendstream.schemas import MESSAGE_SCHEMA

BASE_TIME = dt.datetime(2026, 3, 2, 9, 0, 0)


def messages(spark: SparkSession, payloads, topic: str = "shop.purchases", partition: int = 0,
             timestamps=None) -> DataFrame:
    """A message table with one row per payload (bytes, text or None), offsets 0, 1, 2, ..."""
    rows = []
    for i, p in enumerate(payloads):
        value = p.encode("utf-8") if isinstance(p, str) else p
        ts = timestamps[i] if timestamps else BASE_TIME + dt.timedelta(seconds=i)
        rows.append((topic, partition, i, ts, None, value))
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def normalise(value):
    if isinstance(value, Decimal):
        return str(value.normalize()) if value == value.to_integral() else str(value.normalize())
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    return value


def row_set(rows) -> list:
    return sorted((tuple(normalise(v) for v in r) for r in rows), key=repr)
