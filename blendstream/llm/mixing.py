"""Mix sources to target shares along a curriculum that changes during training.

Every source gets a number of words to contribute (its target) and a weight
schedule over training progress.  Integrating the schedule says how many of its
words are due by any moment; inverting that gives each document the moment at
which it is due, and sorting by it gives the training order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blendstream.llm.common import WORD_PATTERN, read_table, written

# Weight of a source over progress 0 to 1, as (progress, weight) corners joined by straight lines.
Schedule = Sequence[tuple[float, float]]

WEIGHTS = (3.0, 1.0, 2.0)
TAPER, RAMP, STEADY = ((0, 1.5), (1, 0.5)), ((0, 0.5), (1, 1.5)), ((0, 1), (1, 1))
CURRICULUM = (TAPER, RAMP, STEADY)
ROWS_PER_BLOCK = 100_000


def progress_at(fraction: Column, schedule: Schedule) -> Column:
    """The progress at which ``fraction`` of a schedule's whole demand has come due."""
    areas = [(t1 - t0) * (w0 + w1) / 2 for (t0, w0), (t1, w1) in zip(schedule, schedule[1:])]
    total, done, out = sum(areas), 0.0, None
    for area, (t0, w0), (t1, w1) in zip(areas, schedule, schedule[1:]):
        if not area:
            continue
        due = F.greatest(fraction * total - done, F.lit(0.0))
        # The root of w0 x + slope x^2 / 2 = due, in a form that also holds for slope 0.
        slope = (w1 - w0) / (t1 - t0)
        root = F.sqrt(F.greatest(F.lit(w0 * w0) + 2 * slope * due, F.lit(0.0)))
        here = t0 + F.when(due > 0, 2 * due / (w0 + root)).otherwise(0.0)
        done += area
        out = F.when(fraction * total <= done, here) if out is None else out.when(fraction * total <= done, here)
    return out.otherwise(float(schedule[-1][0]))


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, repeats: int) -> DataFrame:
    """Add ``rank`` and ``target`` to one row per source with its ``source_size``.

    Sources in code-point order (null last) take the weights in turn and share
    ``share`` times all words.  A target stops at ``repeats`` times its source's size;
    what is over is shared again by weight.  In order of size per weight, the
    sources that stop come first, so one pass finds the common level.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = sources.withColumn("rank", F.row_number().over(by_name) - 1) \
        .withColumn("weight", F.element_at(cycle, (F.col("rank") % len(weights) + 1).cast("int"))) \
        .withColumn("most", F.col("source_size") * float(repeats)) \
        .withColumn("budget", F.sum("source_size").over(everything) * float(share))
    order = Window.orderBy(F.col("most") / F.col("weight"), "rank")
    before = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    onwards = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return ranked.withColumn("level", (F.col("budget") - before) / onwards) \
        .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level")))
                    .over(everything)) \
        .select("source", "source_size", "rows", "rank",
                F.least("most", F.coalesce(F.col("level") * F.col("weight"), F.col("most"))).alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5, repeats: int = 2,
                curriculum: Sequence[Schedule] = CURRICULUM, seed: int = 17) -> DataFrame:
    """How many words of each document the mix takes, and when.

    Returns doc_id, source, size (words), source_size, target, taken (words, repeats
    counted) and ``positions``: the progress, from 0 to 1, at which each pass over the
    document is due.  Within a source documents come in a fixed random order,
    again and again until the target is met to the word; so one document per
    source may be taken in part.

    A null text has size 0 and is never taken; a null source is a source of its
    own, in last place.  Repeated rows each count.  A source may hold any share of
    the rows: its order is cut into blocks, so no task holds a whole source.
    """
    key = F.xxhash64(F.lit(seed), F.col("doc_id"))
    sized = written(docs.select(
        "doc_id", "source", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN)).cast("long").alias("size"),
        (F.shiftrightunsigned(key, 11) * F.lit(2.0 ** -53)).alias("place")), "document-sizes")
    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"),
                                                         F.count(F.lit(1)).alias("rows")), weights, share, repeats)
    sources = written(sources, "source-targets")
    # A join on a null-safe key: null is a source too.
    of_source = [F.coalesce("source", F.lit("")).alias("_source"), F.col("source").isNull().alias("_none")]
    targets = sources.select(*of_source, "source_size", "rank", "target",
                             F.ceil(F.col("rows") / ROWS_PER_BLOCK).alias("blocks"))
    blocked = sized.select("*", *of_source).join(targets, ["_source", "_none"]) \
        .withColumn("block", F.floor(F.col("place") * F.col("blocks")))
    keys = ["_source", "_none", "block"]
    earlier = Window.partitionBy("_source", "_none").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocked.groupBy(*keys).agg(F.sum("size").alias("words")) \
        .select(*keys, F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy(*keys).orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = blocked.join(carried, keys) \
        .withColumn("at", F.col("before") + F.coalesce(F.sum("size").over(inside), F.lit(0)))
    starts = [F.col("at") + n * F.col("source_size") for n in range(repeats)]
    parts = [F.greatest(F.least(F.floor("target") - s, F.col("size")), F.lit(0)) for s in starts]
    progress = []
    for start, part in zip(starts, parts):
        due = start / F.col("target")
        chosen = F.lit(None).cast("double")
        for i, schedule in enumerate(curriculum):
            chosen = F.when(F.col("rank") % len(curriculum) == i, progress_at(due, schedule)).otherwise(chosen)
        progress.append(F.when(part > 0, chosen))
    return placed.select("doc_id", "source", "size", "source_size", "target",
                         sum(parts[1:], parts[0]).cast("long").alias("taken"),
                         F.array_compact(F.array(*progress)).alias("positions"))


def in_training_order(docs: DataFrame, position: str | None = None, **options) -> DataFrame:
    """The documents of the mix in training order, with the columns of ``docs``.

    The order of rows is lost once they are stored in several files; a column
    named ``position``, if asked for, keeps each row's place from 0 to 1.

    A document appears once for every pass the mix takes over it; a last pass over
    less than half of it is left out.  Documents without an id are left out.
    """
    mixed = mix_sources(docs, **options)
    passes = F.round(F.col("taken") / F.col("size")).cast("int")
    due = mixed.where(F.col("taken") > 0).select(
        F.col("doc_id").alias("_id"), F.explode(F.slice("positions", F.lit(1), passes)).alias("_position")).distinct()
    chosen = docs.join(due, docs["doc_id"] == due["_id"])
    return chosen.repartitionByRange(F.col("_position")).sortWithinPartitions("_position") \
        .select(*docs.columns, *([F.col("_position").alias(position)] if position else []))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What the mix takes from every document, in the order of first use; unused documents last."""
    first = F.element_at(F.when(F.size("positions") > 0, F.col("positions")), 1)
    mixed = mix_sources(read_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", first.alias("position"), "positions") \
        .orderBy(F.col("position").asc_nulls_last(), "doc_id")
