"""The sales warehouse: product versions, sales, and what could not be loaded, with control totals.

A load writes every table to folders of its own.  Readers see none of them until the
load writes a new version of the *manifest*, which says for each landing day which load
holds it.  So all tables change at the same moment, a load that stops half-way changes
nothing, and loading a day again replaces that day everywhere.

Tables, each partitioned by ``landed_day``, the UTC date on which a message arrived:

* ``sales``: every sale with the product version in force at its time, also partitioned
  by ``sale_day``;
* ``unmatched_sales``: valid purchases without such a version;
* ``rejected_messages``: purchase messages that cannot be decoded, with their payload;
* ``control_totals``: one row per day, against which the others were checked.

``product_versions`` holds every version with the times from and until which it applies,
and is replaced whole.  One load may run at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blendstream.functions.columns import utc_date
from blendstream.operators import decode, versions
from blendstream.schemas import PRODUCT_SCHEMA, PURCHASE_SCHEMA
from blendstream.sources.folders import numbered_folders

MANIFEST = "landed_day date, load string, latest boolean"
_PURCHASE = "partition int, offset long, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in PURCHASE_SCHEMA)
TABLES = {
    "sales": "partition int, offset long, version_time timestamp, transaction_time timestamp, transaction_id string, "
             "product_id string, product_category string, product_name string, product_size string, "
             "product_cogs decimal(12,2), product_price decimal(12,2), contains_fruit boolean, contains_veggies boolean, "
             "contains_nuts boolean, contains_caffeine boolean, purchase_price decimal(12,2), purchase_quantity int, "
             "is_member boolean, member_discount decimal(5,4), add_supplements boolean, supplement_price decimal(12,2), "
             "total_purchase decimal(18,2), sale_day date",
    "unmatched_sales": _PURCHASE,
    "rejected_messages": "partition int, offset long, timestamp timestamp, value binary",
    "control_totals": "messages long, rejected long, unmatched long, loaded long, revenue decimal(28,2)",
}
PRODUCT_VERSIONS = "partition int, offset long, valid_to timestamp, " \
    + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in PRODUCT_SCHEMA)


def _manifest(spark: SparkSession, root: str) -> DataFrame:
    """Which load holds each landing day; ``latest`` marks the load whose product versions apply."""
    found = numbered_folders(spark, f"{root}/manifest", "version")
    if not found:
        return spark.createDataFrame([], MANIFEST)
    return spark.read.schema(MANIFEST).parquet(f"{root}/manifest/version={found[-1]:012d}")


def read_warehouse(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A table of the warehouse as the last complete load left it."""
    # A row per day, so it may go to the driver and to every task.
    manifest = _manifest(spark, root)
    loads = sorted({r["load"] for r in manifest.where("latest" if table == "product_versions" else "true").collect()})
    if table == "product_versions":
        paths = [f"{root}/{table}/load={load}" for load in loads]
        return spark.read.schema(PRODUCT_VERSIONS).parquet(*paths) if paths else spark.createDataFrame([], PRODUCT_VERSIONS)
    schema = f"{TABLES[table]}, load string, landed_day date"
    if not loads:
        return spark.createDataFrame([], schema).drop("load")
    rows = spark.read.schema(schema).option("basePath", f"{root}/{table}").parquet(*[f"{root}/{table}/load={load}" for load in loads])
    return rows.join(F.broadcast(manifest.select("load", "landed_day")), ["load", "landed_day"]).drop("load")


def control_totals(examined: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Messages read per landing day beside what the written tables hold; ``adds_up`` says whether they agree."""
    read = examined.groupBy("landed_day").agg(
        F.count(F.lit(1)).alias("messages"), F.count(F.when(F.col("valid"), 1)).alias("valid"),
        F.sum(F.when(F.col("valid"), F.col("total_purchase"))).alias("paid"))
    held = {"rejected": "rejected_messages", "unmatched": "unmatched_sales", "loaded": "sales"}
    for name, table in held.items():
        sums = [F.count(F.lit(1)).alias(name)] + [F.sum("total_purchase").alias(f"{name}_paid")] * (name != "rejected")
        read = read.join(tables[table].groupBy("landed_day").agg(*sums), "landed_day", "left")
    filled = read.na.fill(0)
    adds_up = (F.col("messages") == F.col("rejected") + F.col("unmatched") + F.col("loaded")) \
        & (F.col("valid") == F.col("unmatched") + F.col("loaded")) & (F.col("paid") == F.col("unmatched_paid") + F.col("loaded_paid"))
    return filled.select("landed_day", "messages", *held, F.col("loaded_paid").cast("decimal(28,2)").alias("revenue"),
                         adds_up.alias("adds_up"))


def load_warehouse(purchase_messages: DataFrame, product_messages: DataFrame, root: str) -> None:
    """Load purchase messages, a night's or all, into the warehouse under ``root``.

    ``product_messages`` must be the whole log, since older versions apply to late sales.
    The landing days in ``purchase_messages`` are replaced whole, so pass all messages of
    a day.  Each distinct message counts once.  If the written tables don't add up to
    the messages read, an error is raised and readers keep the earlier state.
    """
    spark, load = purchase_messages.sparkSession, uuid.uuid4().hex

    def store(rows: DataFrame, table: str, *partitions: str) -> DataFrame:
        path = f"{root}/{table}/load={load}"
        # Rebalancing gives each folder few files, yet splits a large one over many tasks.
        spread = rows.hint("rebalance", *partitions) if partitions else rows
        spread.write.partitionBy(*partitions).parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    # The messages are decoded once; all tables below come from this copy.
    examined = store(decode.examined_purchases(purchase_messages).withColumn("landed_day", utc_date("timestamp")), "examined_messages")
    intervals = store(versions.version_intervals(decode.decode_products(product_messages)), "product_versions")
    valid = examined.where("valid").drop("valid", "value", "timestamp")
    enriched = versions.enrich_in_intervals(valid, intervals, keep=("partition", "offset", "landed_day"))
    known_from = intervals.groupBy("product_id").agg(F.min("event_time").alias("known_from"))
    unmatched = valid.join(known_from, "product_id", "left") \
        .where(F.col("known_from").isNull() | (F.col("transaction_time") < F.col("known_from"))).drop("known_from")
    tables = {
        "sales": store(enriched.withColumn("sale_day", utc_date("transaction_time")), "sales", "landed_day", "sale_day"),
        "unmatched_sales": store(unmatched, "unmatched_sales", "landed_day"),
        "rejected_messages": store(examined.where(~F.col("valid")).select("partition", "offset", "timestamp", "value", "landed_day"),
                                   "rejected_messages", "landed_day")}

    totals = store(control_totals(examined, tables), "checked_totals")
    wrong = [str(r["landed_day"]) for r in totals.where(~F.col("adds_up")).orderBy("landed_day").collect()]
    if wrong:
        raise ValueError(f"the written tables don't add up to the messages of {', '.join(wrong)}; nothing was changed")
    store(totals.drop("adds_up"), "control_totals", "landed_day")
    _commit(spark, root, load, totals.select("landed_day"))


def _commit(spark: SparkSession, root: str, load: str, days: DataFrame) -> None:
    """Write the manifest's next version, in which ``load`` holds ``days`` and the other days stay as they are."""
    kept = _manifest(spark, root).where(F.col("landed_day").isNotNull()).join(days, "landed_day", "left_anti") \
        .select("landed_day", "load", F.lit(False).alias("latest"))
    # The row without a day keeps the product versions visible even if no purchase was loaded.
    own = days.select("landed_day", F.lit(load).alias("load"), F.lit(True).alias("latest")) \
        .unionAll(spark.createDataFrame([(None, load, True)], MANIFEST))
    started = numbered_folders(spark, f"{root}/manifest", "version", complete=False)
    number = started[-1] + 1 if started else 0
    kept.unionAll(own).coalesce(1).write.parquet(f"{root}/manifest/version={number:012d}")
