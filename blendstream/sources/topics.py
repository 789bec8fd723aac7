"""Message topics: bounded and unbounded reads, multi-topic feeds, topic sinks.

Two transports give the same ``topic, partition, offset, timestamp, key,
value`` columns:

* **Kafka** (``format("kafka")``) for a live broker, with plaintext or
  SASL_SSL / SCRAM-SHA-512 authentication, see :func:`kafka_options`.
* **Files**: a message table landed as Parquet (one file or a folder of
  files per topic), read in batch or as a file stream.

Landed logs are at-least-once, so the same (partition, offset) may occur
more than once; :func:`distinct_messages` keeps one copy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from blendstream.functions.columns import parse_time_text
from blendstream.functions.json import as_string, field, payload_text, single_object, wrapped_payload
from blendstream.schemas import MESSAGE_SCHEMA

PRODUCTS_TOPIC = "shop.products"
PURCHASES_TOPIC = "shop.purchases"
RESTOCKS_TOPIC = "shop.restocks"

MESSAGE_COLUMNS = [f.name for f in MESSAGE_SCHEMA.fields]


@dataclass(frozen=True)
class KafkaSource:
    """Where and how to reach a Kafka cluster."""

    bootstrap_servers: str
    auth: str = "plaintext"          # or "sasl_scram"
    username: str | None = None
    password: str | None = None


def kafka_options(source: KafkaSource) -> dict[str, str]:
    """Connector options: plaintext by default, ``sasl_scram`` selects SASL_SSL/SCRAM-SHA-512."""
    opts = {"kafka.bootstrap.servers": source.bootstrap_servers}
    if source.auth == "plaintext":
        return opts
    if source.auth != "sasl_scram":
        raise ValueError(f"unknown auth mode {source.auth!r}; use 'plaintext' or 'sasl_scram'")
    if not source.username or source.password is None:
        raise ValueError("sasl_scram needs a username and a password")
    jaas = ("org.apache.kafka.common.security.scram.ScramLoginModule required "
            f'username="{source.username}" password="{source.password}";')
    opts.update({
        "kafka.security.protocol": "SASL_SSL",
        "kafka.sasl.mechanism": "SCRAM-SHA-512",
        "kafka.sasl.jaas.config": jaas,
    })
    return opts


def _stream_path(location: str) -> str:
    """``location`` as a pattern, which file streams accept for a single file and a folder alike."""
    return location if any(c in location for c in "*?[{") else f"{location[:-1]}[{location[-1]}]"


def _of_topics(messages: DataFrame, topics: str | list[str]) -> DataFrame:
    """The rows of the chosen topics; rows that name no topic are kept."""
    names = topics.split(",") if isinstance(topics, str) else topics
    return messages.where(F.col("topic").isNull() | F.col("topic").isin(*names))


def read_topic(spark: SparkSession, source: str | KafkaSource, topics: str | list[str]) -> DataFrame:
    """Bounded read of one or more topics, earliest to latest offset.

    ``source`` is a Kafka cluster or the path of a landed message table.
    """
    if isinstance(source, KafkaSource):
        names = topics if isinstance(topics, str) else ",".join(topics)
        return (spark.read.format("kafka").options(**kafka_options(source))
                .option("subscribe", names)
                .option("startingOffsets", "earliest").option("endingOffsets", "latest")
                .load().select(*MESSAGE_COLUMNS))
    return _of_topics(spark.read.schema(MESSAGE_SCHEMA).parquet(source), topics)


def stream_topic(spark: SparkSession, source: str | KafkaSource, topics: str | list[str],
                 max_files_per_trigger: int | None = None,
                 max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Unbounded read: replay from the earliest offset, then follow new messages.

    ``max_offsets_per_trigger`` (Kafka) and ``max_files_per_trigger`` (files)
    bound each micro-batch, which bounds what a stateful operator sees of one
    key per batch during a catch-up replay.
    """
    if isinstance(source, KafkaSource):
        names = topics if isinstance(topics, str) else ",".join(topics)
        reader = (spark.readStream.format("kafka").options(**kafka_options(source))
                  .option("subscribe", names).option("startingOffsets", "earliest"))
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
        return reader.load().select(*MESSAGE_COLUMNS)
    # A stream would wait for a missing table; a batch read of it raises an error.
    spark.read.schema(MESSAGE_SCHEMA).parquet(source)
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _of_topics(reader.parquet(_stream_path(source)), topics)


# Offsets whose arrival one state entry remembers, a bit for each.
OFFSETS_PER_ENTRY = 1 << 16


def _first_arrivals(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The rows whose offset has not been seen; an empty state stands for a range that is complete."""
    start, seen = key[-1] * OFFSETS_PER_ENTRY, np.zeros(OFFSETS_PER_ENTRY, bool)
    if state.exists:
        bits = np.frombuffer(state.get[0], np.uint8)
        seen = np.unpackbits(bits).astype(bool) if len(bits) else ~seen
    for chunk in chunks:
        places = chunk["offset"].to_numpy() - start
        _, first = np.unique(places, return_index=True)
        fresh = np.sort(first[~seen[places[first]]])
        seen[places] = True
        yield chunk.iloc[fresh].drop(columns="_range")
    state.update((b"" if seen.all() else np.packbits(seen).tobytes(),))


def messages_once(messages: DataFrame) -> DataFrame:
    """Each message of a stream once, however late a copy arrives.

    The state is a bit per offset, and nothing but a mark once a range of offsets is
    complete.  A million messages that arrive in order take some kilobytes.
    """
    columns = messages.columns
    ranged = messages.withColumn("_range", F.floor(F.col("offset") / F.lit(OFFSETS_PER_ENTRY)).cast("bigint"))
    return ranged.groupBy("topic", "partition", "_range").applyInPandasWithState(
        _first_arrivals, messages.schema, "seen binary", "append", GroupStateTimeout.NoTimeout).select(*columns)


def distinct_messages(messages: DataFrame, keys: tuple[str, ...] = ("partition", "offset"),
                      watermark: tuple[str, str] | None = None) -> DataFrame:
    """One row per message: landed copies share (partition, offset) and are identical.

    On a stream, ``watermark`` (time column, delay) drops and forgets rows later than the
    delay, which only suits jobs that drop late rows anyway; :func:`messages_once` drops none.
    """
    if messages.isStreaming and watermark:
        column, delay = watermark
        return messages.withWatermark(column, delay).dropDuplicates(list(keys) + [column])
    return messages.dropDuplicates(list(keys))


def topic_feed(*message_tables: DataFrame) -> DataFrame:
    """Several topics as one feed of JSON-object messages, tagged by topic.

    Each distinct (topic, partition, offset) once.  ``product_id`` is the
    object's product_id text, ``event_time`` its transaction_time (purchases)
    or event_time (other topics); ``payload`` the text unchanged.  Payloads
    that are not a UTF-8 JSON object give no row.
    """
    feed = message_tables[0].unionByName(message_tables[1]) if len(message_tables) > 1 \
        else message_tables[0]
    for more in message_tables[2:]:
        feed = feed.unionByName(more)
    coordinates = ["topic", "partition", "offset", "timestamp"]
    parsed = feed.select(*coordinates, payload_text(F.col("value")).alias("payload")) \
        .select(*coordinates, "payload", wrapped_payload(F.col("payload")).alias("wrapped")) \
        .select(*coordinates, "payload", single_object(F.col("payload"), F.col("wrapped")).alias("obj"))
    time_field = F.when(F.col("topic") == PURCHASES_TOPIC, field(F.col("obj"), "transaction_time")) \
        .otherwise(field(F.col("obj"), "event_time"))
    typed = parsed.select(
        "topic", "partition", "offset", "timestamp",
        as_string(field(F.col("obj"), "product_id")).alias("product_id"),
        parse_time_text(as_string(time_field)).alias("event_time"),
        "payload", F.col("obj").isNotNull().alias("_is_object"))
    # Filter after de-duplication, so the filter is not pushed under the parse.
    return distinct_messages(typed, ("topic", "partition", "offset")) \
        .where(F.col("_is_object")).drop("_is_object")


def to_messages(records: DataFrame, topic: str, value: Column, key: Column | None = None) -> DataFrame:
    """Shape rows as topic messages: ``topic``, optional ``key`` and UTF-8 ``value``."""
    cols = [F.lit(topic).alias("topic"), F.encode(value, "UTF-8").alias("value")]
    if key is not None:
        cols.append(F.encode(key, "UTF-8").alias("key"))
    return records.select(*cols)


# A row's number within its task fills the lower bits of Spark's row ids.
ROW_NUMBER_BITS = 33


def landed(messages: DataFrame, first_offset: int = 0) -> DataFrame:
    """Messages as rows of a landed log: each writing task is a partition, its rows numbered from ``first_offset``."""
    key = F.col("key") if "key" in messages.columns else F.lit(None)
    number = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << ROW_NUMBER_BITS) - 1))
    return messages.select("topic", F.spark_partition_id().alias("partition"), (number + first_offset).alias("offset"),
                           F.current_timestamp().alias("timestamp"), key.cast("binary").alias("key"), "value")


def write_topic(messages: DataFrame, sink: str | KafkaSource, topic: str | None = None,
                mode: str = "append", first_offset: int = 0) -> None:
    """Publish messages (``topic``, ``value``, optional ``key``) to Kafka or land them in a folder.

    :func:`read_topic` reads the folder back.  To add to one that has messages, pass
    a ``first_offset`` above theirs.
    """
    if isinstance(sink, KafkaSource):
        writer = messages.write.format("kafka").options(**kafka_options(sink))
        if topic:
            writer = writer.option("topic", topic)
        writer.save()
        return
    landed(messages, first_offset).write.mode(mode).parquet(sink)
