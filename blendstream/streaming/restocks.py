"""Restocking over a live purchase stream, with each product's stock kept as state.

Lines apply per product in arrival order (broker timestamp, partition,
offset).  After a line's quantity is subtracted, a level at or below the
minimum gets exactly one restock; levels may go negative.  The state is one
number per product (its current level) and is checkpointed, so a restart
continues from the committed level.

The update of :func:`stream_restocks` is a
sequential recurrence per key across micro-batches, which
``applyInPandasWithState`` expresses directly.  Within a micro-batch a
group's rows arrive in unordered chunks, so they are gathered and sorted
first.  What one key brings to one call is therefore bounded by the
micro-batch size: bound the source (``maxOffsetsPerTrigger`` for Kafka,
``maxFilesPerTrigger`` for landed files, see
:func:`blendstream.sources.topics.stream_topic`) when replaying a long
backlog, and a hot product is replayed batch after batch instead of at once.
For streams with hot products, :func:`replay_arrivals` spreads each batch over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from blendstream.operators.encode import encode_restock_messages
from blendstream.operators.inventory import LEDGER_SCHEMA, MIN_INVENTORY, RESTOCK_AMOUNT, inventory_ledger, restock_events
from blendstream.sources.folders import numbered_folders
from blendstream.sources.topics import RESTOCKS_TOPIC, to_messages, write_topic

RESTOCK_EVENT_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("existing_level", T.LongType()),
    T.StructField("stock_quantity", T.IntegerType()),
    T.StructField("new_level", T.LongType()),
])
LEVEL_STATE_SCHEMA = T.StructType([T.StructField("level", T.LongType())])


def replay_levels(opening: int, quantities, minimum: int, amount: int):
    """Levels after each sale from ``opening``: (after sale, after restock, restocked) arrays.

    Vectorised with the ledger's closed form (restocks made by line ``n`` are
    ``n + min(0, min over j <= n of (N(j) - j))``, ``N`` the restocks needed
    after cumulative sales), valid for non-negative quantities; otherwise the
    plain recurrence is applied line by line.
    """
    q = np.asarray(quantities, dtype=np.int64)
    if q.size and q.min() < 0:
        after_sale, after, restocked = [], [], []
        level = opening
        for x in q.tolist():
            sold = level - x
            level = sold + amount if sold <= minimum else sold
            after_sale.append(sold), after.append(level), restocked.append(sold <= minimum)
        return np.array(after_sale, dtype=np.int64), np.array(after, dtype=np.int64), np.array(restocked)
    n = np.arange(1, q.size + 1, dtype=np.int64)
    sold_total = np.cumsum(q)
    needed = np.maximum(0, np.floor_divide(sold_total - opening + minimum, amount) + 1)
    made = n + np.minimum(0, np.minimum.accumulate(needed - n)) if q.size else n
    made_before = np.concatenate(([0], made[:-1])) if q.size else made
    base = opening - sold_total
    return base + amount * made_before, base + amount * made, made > made_before


def _restock_fn(minimum: int, amount: int):
    def update(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        lines = pd.concat(list(chunks), ignore_index=True)
        lines = lines.sort_values(["timestamp", "partition", "offset"], kind="mergesort")
        opening = int(state.get[0]) if state.exists else int(lines["opening_level"].iloc[0])
        after_sale, after, restocked = replay_levels(opening, lines["quantity"].to_numpy(), minimum, amount)
        state.update((int(after[-1]) if len(after) else opening,))
        chosen = lines[restocked]
        yield pd.DataFrame({
            "partition": chosen["partition"].astype("int32").to_numpy(),
            "offset": chosen["offset"].astype("int64").to_numpy(),
            "event_time": chosen["transaction_time"].to_numpy(),
            "product_id": chosen["product_id"].to_numpy(),
            "existing_level": after_sale[restocked].astype("int64"),
            "stock_quantity": np.full(int(restocked.sum()), amount, dtype="int32"),
            "new_level": after[restocked].astype("int64"),
        })
    return update


def stream_restocks(lines: DataFrame, opening: DataFrame, minimum: int = MIN_INVENTORY,
                    amount: int = RESTOCK_AMOUNT) -> DataFrame:
    """Restock events from a decoded purchase stream that kept the broker ``timestamp``.

    ``opening`` (``product_id, opening_level``) is static; lines of products
    without opening stock are ignored.  Decode the lines with a watermark on ``timestamp``:
    Spark allows one operator with a state of its own in a stream, and decoding without
    a watermark is one.  :func:`replay_arrivals` has no such limit.
    """
    joined = lines.select("partition", "offset", "timestamp", "transaction_time", "product_id",
                          "quantity").join(opening, "product_id")
    return joined.groupBy("product_id").applyInPandasWithState(
        _restock_fn(minimum, amount), RESTOCK_EVENT_SCHEMA, LEVEL_STATE_SCHEMA, "append",
        GroupStateTimeout.NoTimeout)


ARRIVED_SCHEMA = "partition int, offset long, timestamp timestamp, transaction_time timestamp, product_id string, quantity int"
# Lines that arrive within so many seconds are replayed by one task.
ARRIVAL_BLOCK_SECONDS = 5
# Room in the restocks topic for the messages of one micro-batch and partition.
OFFSETS_PER_BATCH = 1 << 32


def replay_arrivals(lines: DataFrame, opening: DataFrame, folder: str, checkpoint: str, minimum: int = MIN_INVENTORY,
                    amount: int = RESTOCK_AMOUNT, available_now: bool = False, trigger: str = "1 minute") -> StreamingQuery:
    """Keep every product's stock over a purchase stream; write restock events and publish each as a message.

    Like :func:`stream_restocks`, but a product may take up a large share of the stream:
    each micro-batch is replayed in blocks by many tasks, from the levels that the batch
    before it left.  ``lines`` are decoded purchases with the broker ``timestamp``.  Under
    ``folder`` lie ``lines``, ``events``, ``topic`` (the restocks topic) and ``levels`` (the state), each with a
    folder per micro-batch, so a batch that is run again replaces its own rows.
    """
    spark = lines.sparkSession

    def replay(batch: DataFrame, batch_id: int) -> None:
        own = f"batch={batch_id:012d}"
        saved = [i for i in numbered_folders(spark, f"{folder}/levels", "batch") if i < batch_id]
        levels = opening.select("product_id", "opening_level")
        if saved:
            last = spark.read.schema("product_id string, level long").parquet(f"{folder}/levels/batch={saved[-1]:012d}")
            levels = levels.join(last, "product_id", "left").select("product_id", F.coalesce("level", "opening_level").alias("opening_level"))
        # The ledger reads its lines several times, and a batch decodes its messages anew each time.
        batch.select("partition", "offset", "timestamp", "transaction_time", "product_id", "quantity") \
            .write.mode("overwrite").parquet(f"{folder}/lines/{own}")
        arrived = spark.read.schema(ARRIVED_SCHEMA).parquet(f"{folder}/lines/{own}")
        moves = inventory_ledger(arrived, levels, minimum, amount, ARRIVAL_BLOCK_SECONDS, ["timestamp", "partition", "offset"])
        moves.write.mode("overwrite").parquet(f"{folder}/moves/{own}")
        moves = spark.read.schema(LEDGER_SCHEMA).parquet(f"{folder}/moves/{own}")
        events = restock_events(moves, amount)
        events.write.mode("overwrite").parquet(f"{folder}/events/{own}")
        messages = to_messages(encode_restock_messages(events), RESTOCKS_TOPIC, F.col("value"))
        write_topic(messages, f"{folder}/topic/{own}", mode="overwrite", first_offset=batch_id * OFFSETS_PER_BATCH)
        change = moves.groupBy("product_id").agg(F.sum(F.col("level_after") - F.col("level_before")).alias("change"))
        # Written last: a batch without levels is run again.
        levels.join(change, "product_id", "left") \
            .select("product_id", (F.col("opening_level") + F.coalesce("change", F.lit(0))).alias("level")) \
            .write.mode("overwrite").parquet(f"{folder}/levels/{own}")

    writer = lines.writeStream.foreachBatch(replay).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)).start()


def read_restocks(spark: SparkSession, folder: str) -> DataFrame:
    """The events that :func:`replay_arrivals` wrote."""
    done = numbered_folders(spark, f"{folder}/levels", "batch")
    if not done:
        return spark.createDataFrame([], RESTOCK_EVENT_SCHEMA)
    return spark.read.schema(RESTOCK_EVENT_SCHEMA).parquet(*[f"{folder}/events/batch={i:012d}" for i in done])
