"""Long-running streaming jobs over the message topics.

Every job reads a topic as a stream from the earliest offset, decodes it with
the same operators as the batch jobs, and writes with a checkpoint, so a
stop and restart neither loses nor repeats input.  Sinks:

* **complete-mode reports** (sliding windows, running totals) are handed to
  ``foreachBatch``: each trigger writes a new copy of the result table and prints
  the top rows, so no sink ever pulls the whole result to the driver;
* **ingested tables** use the Parquet file sink, which commits files
  exactly once through its own log;
* **merges and rollups** run per micro-batch in ``foreachBatch`` and write to
  a folder named by the batch id, so a replayed batch rewrites the same
  folder instead of adding a second copy.

``available_now=True`` processes what is there and stops, which suits
scheduled runs and tests; otherwise the processing-time trigger is used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blendstream.functions.columns import utc_date
from blendstream.operators import decode, reports, versions, windows
from blendstream.sources.folders import numbered_folders
from blendstream.schemas import PRODUCT_TABLE_COLUMNS, PURCHASE_COLUMNS

# File sizing of ingested tables: at most 50,000 rows per file, new rows
# committed at least hourly.
MAX_ROWS_PER_FILE = 50_000
INGEST_TRIGGER = "1 hour"


def _trigger(writer, interval: str, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def _start(writer, checkpoint: str, name: str | None = None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return writer.start()


@dataclass(frozen=True)
class TableSpec:
    """A queryable table: name, columns, time column, and where its files live."""

    name: str
    columns: tuple[str, ...]
    time_column: str
    path: str


def create_table(spark: SparkSession, spec: TableSpec, schema) -> None:
    """Declare ``spec.name`` as a Parquet table over ``spec.path`` with the given columns.

    The table is partitioned by ``event_date``, the UTC date of its time
    column, so date filters prune files.  Reads go through the streaming
    sink's commit log, so only committed files are ever visible.
    """
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields
                        if f.name in spec.columns)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {spec.name} ({columns}, event_date DATE) "
              f"USING parquet PARTITIONED BY (event_date) LOCATION '{spec.path}'")


def refresh_table(spark: SparkSession, name: str) -> None:
    """Register partitions added by the stream since the last refresh."""
    spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")


def drop_table(spark: SparkSession, name: str) -> None:
    """Forget a table; its files stay where they are."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def _with_date(df: DataFrame, time_column: str) -> DataFrame:
    return df.withColumn("event_date", utc_date(time_column))


def ingest_table(rows: DataFrame, spec: TableSpec, checkpoint: str, available_now: bool = False,
                 trigger: str = INGEST_TRIGGER) -> StreamingQuery:
    """Append decoded rows to a table, exactly once, with bounded file sizes.

    The table is declared first from the rows' own fixed schema.
    """
    create_table(rows.sparkSession, spec, rows.schema)
    out = _with_date(rows.select(*spec.columns), spec.time_column)
    writer = out.writeStream.format("parquet").option("path", spec.path) \
        .option("maxRecordsPerFile", MAX_ROWS_PER_FILE).partitionBy("event_date").outputMode("append")
    return _start(_trigger(writer, trigger, available_now), checkpoint)


def read_table_folder(spark: SparkSession, spec: TableSpec) -> DataFrame:
    """The committed rows of a table written by :func:`ingest_table`, through the catalog."""
    refresh_table(spark, spec.name)
    return spark.table(spec.name).select(*spec.columns)


def ingest_products(messages: DataFrame, spec: TableSpec, checkpoint: str,
                    available_now: bool = False) -> StreamingQuery:
    """Products topic to the products table: every valid version, each message once."""
    rows = decode.decode_products(messages)
    return ingest_table(rows, spec, checkpoint, available_now)


def ingest_purchases(messages: DataFrame, spec: TableSpec, checkpoint: str,
                     available_now: bool = False) -> StreamingQuery:
    """Purchases topic to the purchases table: every valid line, each message once."""
    rows = decode.decode_purchases(messages)
    return ingest_table(rows, spec, checkpoint, available_now)


def enrich_stream(messages: DataFrame, product_versions: DataFrame,
                  keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Decoded purchase stream joined to the current product versions (stream-static join).

    The product side is read once when the query starts; restart the query to
    pick up newer releases.  Rows already written are not revised.
    """
    return versions.enrich_purchases(decode.decode_purchases(messages), product_versions, keep=keep)


def ingest_enriched(messages: DataFrame, product_versions: DataFrame, spec: TableSpec,
                    checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Enriched purchase lines appended to a table, time column ``transaction_time``."""
    return ingest_table(enrich_stream(messages, product_versions, keep=()), spec, checkpoint,
                        available_now)


def _show_top(df: DataFrame, order, rows: int) -> None:
    """Print the first rows in report order; only those rows reach the driver."""
    df.orderBy(*order).drop("_sales").show(rows, truncate=False)


def _replace(df: DataFrame, path: str, batch_id: int) -> str:
    """Write the whole new result to a folder of its own, so readers never find it half-written."""
    folder = f"{path}/batch={batch_id:012d}"
    df.write.mode("overwrite").parquet(folder)
    return folder


def sliding_window_report(messages: DataFrame, result_path: str, checkpoint: str,
                          available_now: bool = False, trigger: str = "1 minute",
                          show_rows: int = 10) -> StreamingQuery:
    """Sliding-window sales, fully re-emitted each trigger (complete mode).

    The 10-minute watermark on the sale time is declared after de-duplication.
    Complete mode keeps every window, so late lines still count; use
    :func:`sliding_window_append` to close windows and drop late lines.
    """
    sales = windows.sliding_sales(decode.decode_purchases(messages), watermark=windows.WATERMARK)
    report = windows.format_window_report(sales)

    def publish(batch: DataFrame, batch_id: int) -> None:
        _replace(batch, result_path, batch_id)
        if show_rows:
            _show_top(batch, [F.col("start").desc(), F.col("_sales").desc(), F.col("product_id")],
                      show_rows)

    writer = report.writeStream.outputMode("complete").foreachBatch(publish)
    return _start(_trigger(writer, trigger, available_now), checkpoint)


def running_totals_report(messages: DataFrame, result_path: str, checkpoint: str,
                          available_now: bool = False, trigger: str = "2 minutes",
                          show_rows: int = 10) -> StreamingQuery:
    """All-time revenue and drinks per product, no watermark, fully re-emitted each trigger."""
    totals = reports.product_sales(decode.decode_purchases(messages))
    report = reports.format_report(totals, units="quantity", units_as="drinks")

    def publish(batch: DataFrame, batch_id: int) -> None:
        _replace(batch, result_path, batch_id)
        if show_rows:
            _show_top(batch, [F.col("_sales").desc(), F.col("product_id")], show_rows)

    writer = report.writeStream.outputMode("complete").foreachBatch(publish)
    return _start(_trigger(writer, trigger, available_now), checkpoint)


def live_window_table(messages: DataFrame, name: str, result_path: str, checkpoint: str,
                      available_now: bool = False, trigger: str = "1 minute") -> StreamingQuery:
    """Sliding-window sales kept as a live table ``name``, read by SQL while the stream runs.

    Each trigger writes the whole result to shared storage and points the table
    at it; ``query.status`` and ``query.lastProgress`` show the query's state.
    """
    spark = messages.sparkSession
    sales = windows.sliding_sales(decode.decode_purchases(messages), watermark=windows.WATERMARK)
    report = windows.format_window_report(sales).drop("_sales")

    def publish(batch: DataFrame, batch_id: int) -> None:
        folder = _replace(batch, result_path, batch_id)
        spark.read.schema(batch.schema).parquet(folder).createOrReplaceTempView(name)

    writer = report.writeStream.outputMode("complete").foreachBatch(publish)
    return _start(_trigger(writer, trigger, available_now), checkpoint, name)


def sliding_window_append(messages: DataFrame, result_path: str, checkpoint: str,
                          available_now: bool = False, trigger: str = "1 minute") -> StreamingQuery:
    """Sliding-window sales emitted once per window, after the watermark passes it.

    Lines more than 10 minutes behind the greatest sale time seen are dropped,
    and the state of closed windows is evicted, so state stays bounded.
    """
    lines = decode.decode_purchases(messages, watermark=("transaction_time", windows.WATERMARK))
    sales = windows.sliding_sales(lines)
    writer = sales.writeStream.format("parquet").option("path", result_path).outputMode("append")
    return _start(_trigger(writer, trigger, available_now), checkpoint)


# Parts of the current-products table, by a hash of the product id.
PRODUCT_PARTS = 64


def upsert_current_products(messages: DataFrame, table_path: str, checkpoint: str,
                            available_now: bool = False, trigger: str = "1 minute") -> StreamingQuery:
    """Merge each batch of product versions into a current-products table keyed by product_id.

    A version replaces the stored row only if it is later by
    ``(event_time, partition, offset)``, so replays and re-orderings change
    nothing.  A batch rewrites only the parts of the table that its products fall in; an
    index, written last, says which batch holds each part, so readers never see half a merge.
    """
    spark = messages.sparkSession
    part = F.pmod(F.xxhash64("product_id"), F.lit(PRODUCT_PARTS)).cast("int")

    def merge(batch: DataFrame, batch_id: int) -> None:
        own = f"batch={batch_id:012d}"
        versions.latest_products(batch).withColumn("part", part).write.mode("overwrite").parquet(f"{table_path}/arrived/{own}")
        arrived = spark.read.parquet(f"{table_path}/arrived/{own}")
        touched = {r["part"] for r in arrived.select("part").distinct().collect()}
        if not touched:
            return
        index = _part_index(spark, table_path, before=batch_id)
        stored = [f"{table_path}/parts/batch={index[p]:012d}/part={p}" for p in sorted(touched & index.keys())]
        known = arrived.drop("part")
        if stored:
            known = known.unionByName(spark.read.schema(known.schema).parquet(*stored))
        versions.latest_products(known).withColumn("part", part).repartition("part") \
            .write.mode("overwrite").partitionBy("part").parquet(f"{table_path}/parts/{own}")
        rows = [(p, batch_id if p in touched else index[p]) for p in sorted(touched | index.keys())]
        spark.createDataFrame(rows, "part int, batch long").coalesce(1).write.mode("overwrite").parquet(f"{table_path}/index/{own}")

    writer = decode.decode_products(messages).writeStream.foreachBatch(merge)
    return _start(_trigger(writer, trigger, available_now), checkpoint)


def _part_index(spark: SparkSession, table_path: str, before: int | None = None) -> dict[int, int]:
    """The batch that last wrote each part of a current-products table."""
    found = [i for i in numbered_folders(spark, f"{table_path}/index", "batch") if before is None or i < before]
    if not found:
        return {}
    return {r["part"]: r["batch"] for r in spark.read.parquet(f"{table_path}/index/batch={found[-1]:012d}").collect()}


def current_products(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The table that :func:`upsert_current_products` keeps, or None before its first batch."""
    index = _part_index(spark, table_path)
    paths = [f"{table_path}/parts/batch={batch:012d}/part={part}" for part, batch in sorted(index.items())]
    return spark.read.parquet(*paths) if paths else None


def latest_snapshot(spark: SparkSession, table_path: str, before: int | None = None) -> DataFrame | None:
    """The newest committed snapshot of an upserted table (optionally older than a batch id)."""
    ids = [i for i in numbered_folders(spark, table_path, "batch") if before is None or i < before]
    if not ids:
        return None
    return spark.read.parquet(f"{table_path}/batch={max(ids):012d}")


def minute_rollup_stream(messages: DataFrame, product_versions: DataFrame, table_path: str,
                         checkpoint: str, available_now: bool = False,
                         trigger: str = "1 minute") -> StreamingQuery:
    """Keep the per-product, per-minute rollup current as purchases arrive.

    Each micro-batch is enriched and pre-aggregated on its own and written to
    a folder named by its batch id (a replay rewrites the same folder).  Late
    lines, however late, add to their own minute; :func:`read_rollup` folds the
    batch deltas into the current table.
    """
    enriched = enrich_stream(messages, product_versions, keep=())

    def add_delta(batch: DataFrame, batch_id: int) -> None:
        reports.minute_rollup(batch).write.mode("overwrite") \
            .parquet(f"{table_path}/batch={batch_id:012d}")

    writer = enriched.writeStream.foreachBatch(add_delta)
    return _start(_trigger(writer, trigger, available_now), checkpoint)


ROLLUP_SCHEMA = ("product_id string, transaction_count bigint, total_quantity bigint, "
                 "total_purchases decimal(28,2), minutes_since_epoch bigint")


def _fold(parts: DataFrame) -> DataFrame:
    return parts.groupBy("product_id", "minutes_since_epoch").agg(
        F.sum("transaction_count").alias("transaction_count"),
        F.sum("total_quantity").cast("bigint").alias("total_quantity"),
        F.sum("total_purchases").cast("decimal(28,2)").alias("total_purchases")) \
        .select("product_id", "transaction_count", "total_quantity", "total_purchases",
                "minutes_since_epoch")


def read_rollup(spark: SparkSession, table_path: str) -> DataFrame:
    """The current minute rollup: the latest compaction plus newer batch deltas, summed.

    Without a compaction, all batch deltas are summed per product and minute.
    """
    compacted = numbered_folders(spark, table_path, "compacted")
    upto = compacted[-1] if compacted else -1
    paths = [f"{table_path}/compacted={upto:012d}"] if compacted else []
    paths += [f"{table_path}/batch={i:012d}" for i in numbered_folders(spark, table_path, "batch") if i > upto]
    if not paths:
        return spark.createDataFrame([], ROLLUP_SCHEMA)
    return _fold(spark.read.schema(ROLLUP_SCHEMA).parquet(*paths))


def compact_rollup(spark: SparkSession, table_path: str) -> int | None:
    """Fold the rollup so far into one ``compacted=<last batch id>`` folder; returns that id.

    Later reads start from it and add only newer deltas.  Earlier folders are
    left in place; a compaction that fails part-way leaves no ``_SUCCESS`` and
    is ignored.
    """
    batches = numbered_folders(spark, table_path, "batch")
    if not batches:
        return None
    current = read_rollup(spark, table_path)
    last = batches[-1]
    current.write.mode("overwrite").parquet(f"{table_path}/compacted={last:012d}")
    return last


PRODUCTS_TABLE_COLUMNS = tuple(PRODUCT_TABLE_COLUMNS)
PURCHASES_TABLE_COLUMNS = tuple(PURCHASE_COLUMNS)
