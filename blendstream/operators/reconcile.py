"""Compare and merge purchase lines of the topic with those of saved export files.

A basket may hold the same line several times, so lines are matched by how often
they occur: two lines are the same sale if six of their fields are equal, and each
matches one line of the other side at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blendstream.functions.columns import utc_date
from blendstream.schemas import PURCHASE_COLUMNS

SAME_LINE = ["transaction_time", "transaction_id", "product_id", "price", "quantity", "total_purchase"]


def line_counts(topic: DataFrame, exported: DataFrame) -> DataFrame:
    """How often each distinct line occurs on either side: the six fields, topic_lines and export_lines.

    One aggregate over both sides, so many equal lines are added up before they are shuffled.
    """
    sides = [lines.select(*SAME_LINE, F.lit(int(side == 0)).alias("_t"), F.lit(side).alias("_e"))
             for side, lines in enumerate((topic, exported))]
    return sides[0].unionAll(sides[1]).groupBy(*SAME_LINE).agg(
        F.sum("_t").alias("topic_lines"), F.sum("_e").alias("export_lines"))


def reconcile_exports(topic: DataFrame, exported: DataFrame) -> DataFrame:
    """Lines that occur more often on one side, for the UTC days on which any exported line falls."""
    # One row per day of exports.
    days = exported.select(utc_date("transaction_time").alias("_day")).distinct()
    covered = topic.withColumn("_day", utc_date("transaction_time")).join(F.broadcast(days), "_day", "left_semi")
    return line_counts(covered, exported).where(F.col("topic_lines") != F.col("export_lines"))


def purchase_history(topic: DataFrame, exported: DataFrame) -> DataFrame:
    """Every sale line once, with all ten fields and ``from_export``: the topic's lines and those it lacks.

    Where the exports hold a line more often than the topic, the surplus is taken from
    them.  Of equal lines that differ in other fields, those go in first that differ
    least from null, then in field order, so that reruns agree.
    """
    others = [c for c in PURCHASE_COLUMNS if c not in SAME_LINE]
    # Equal lines are counted, not listed, so a line repeated many times stays one row until the end.
    counted = topic.groupBy(*PURCHASE_COLUMNS).agg(F.count(F.lit(1)).alias("_n")).withColumn("from_export", F.lit(False))
    missing = line_counts(topic, exported).where(F.col("export_lines") > F.col("topic_lines")) \
        .select(*SAME_LINE, (F.col("export_lines") - F.col("topic_lines")).alias("_missing"))
    variants = exported.groupBy(*PURCHASE_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    # A line has few variants: its other fields are two flags, a rate and a price.
    listed = variants.groupBy(*SAME_LINE).agg(F.array_sort(F.collect_list(F.struct(*others, "_n"))).alias("_v"))
    surplus = missing.join(listed, SAME_LINE).select(*SAME_LINE, "_missing", F.posexplode("_v").alias("_i", "_one"), "_v")
    before = F.aggregate(F.slice("_v", F.lit(1), F.col("_i")), F.lit(0).cast("bigint"), lambda total, v: total + v["_n"])
    taken = F.least(F.col("_one._n"), F.col("_missing") - before)
    added = surplus.withColumn("_n", taken).where(F.col("_n") > 0).select(
        *SAME_LINE, *[F.col(f"_one.{c}").alias(c) for c in others], "_n", F.lit(True).alias("from_export"))
    return counted.unionByName(added).withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_n")))) \
        .select(*PURCHASE_COLUMNS, "from_export")


def history_counts(history: DataFrame) -> DataFrame:
    """The distinct lines of a completed history, how often each occurs, and how many of these the topic lacks."""
    return history.groupBy(*SAME_LINE).agg(F.count(F.lit(1)).alias("lines"), F.count(F.when(F.col("from_export"), 1)).alias("from_exports"))


def audit_logs(log: DataFrame, readable: dict[str, DataFrame]) -> DataFrame:
    """Completeness of each partition of each topic in a landed message log.

    ``readable`` gives, for each chosen topic, the coordinates of its messages that can
    be decoded; rows of other topics are left out.  Repeated rows count as landed but
    are one message.  ``missing`` counts the offsets between the first and last that no row has.
    """
    keys = ["topic", "partition"]
    chosen = log.where(F.col("topic").isin(*readable))
    # Copies are merged by offset first, so a partition with very many rows is spread over all tasks.
    offsets = chosen.groupBy(*keys, "offset").agg(F.count(F.lit(1)).alias("rows"), F.max("timestamp").alias("timestamp"))
    seen = offsets.groupBy(*keys).agg(
        F.sum("rows").alias("landed_rows"), F.count(F.lit(1)).alias("messages"), F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"), F.max("timestamp").alias("last_timestamp"))
    read = None
    for topic, rows in readable.items():
        counted = rows.groupBy("partition").agg(F.count(F.lit(1)).alias("readable")).withColumn("topic", F.lit(topic))
        read = counted if read is None else read.unionByName(counted)
    return seen.join(read, keys, "left").select(
        *keys, "landed_rows", "messages", "first_offset", "last_offset",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("messages")).alias("missing"),
        (F.col("messages") - F.coalesce("readable", F.lit(0))).alias("unreadable"), "last_timestamp")
