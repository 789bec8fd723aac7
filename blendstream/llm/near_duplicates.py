"""Find documents that share most of their word shingles, by min-max hashing.

Each permutation of the shingles gives two signature values, its smallest and
its largest hash, so a signature needs half the hash evaluations.  Documents
that agree in one band of their signatures become candidates, and candidates are
confirmed on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blendstream.llm.common import read_table, text_slices, words, written
from blendstream.llm.components import connected_components

SHINGLE_WORDS = 5
SIMILARITY = (75, 100)
# At similarity 0.75 a pair agrees in no band with a chance of 6 in 100,000; at 0.8, of 7 in 10 million.
BANDS, VALUES_PER_BAND = 36, 5
PERMUTATIONS = BANDS * VALUES_PER_BAND // 2
# Shingles that one comparing task holds of each side of a block.
SHINGLES_PER_BLOCK = 400_000
# Texts of each side, however short: a task's matrices grow with the square of their number.
TEXTS_PER_BLOCK = 1_500
COLUMNS_PER_PRODUCT = 4096


def odd_numbers(count: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 1 << 63, count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


PLACES, MULTIPLIERS = odd_numbers(SHINGLE_WORDS, 1), odd_numbers(PERMUTATIONS, 2)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; equal only for equal values."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def shingles(text: str | None) -> np.ndarray:
    """The sorted distinct hashes of a text's five-word shingles.

    A text of fewer words has one shingle, all of it; one without words has none.
    """
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in words(text)], np.uint64)
    size = min(len(hashes), SHINGLE_WORDS)
    if not size:
        return hashes
    total = np.full(len(hashes) - size + 1, size, np.uint64)
    for i in range(size):
        total += mixed(hashes[i:i + len(total)] * PLACES[i])
    return np.unique(mixed(total))


def band_hashes(found: np.ndarray) -> np.ndarray:
    """One hash per band of the min-max signature of a shingle set."""
    low, high = np.full(PERMUTATIONS, -1).astype(np.uint64), np.zeros(PERMUTATIONS, np.uint64)
    for start in range(0, len(found), 4096):
        values = found[start:start + 4096, None] * MULTIPLIERS
        low, high = np.minimum(low, values.min(0)), np.maximum(high, values.max(0))
    signature = np.concatenate([low, high]).reshape(BANDS, VALUES_PER_BAND)
    return mixed((mixed(signature) * PLACES[:VALUES_PER_BAND]).sum(1, dtype=np.uint64)).view(np.int64)


def sketch(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, ``same`` (a 128-bit hash of the shingle set) and its ``bands``, per row."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            sets = [shingles(t) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                 pa.array([band_hashes(s) if len(s) else None for s in sets], pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "same", "bands"])

    return docs.select(F.col("doc_id").cast("long"), "text") \
        .mapInArrow(run, "doc_id long, n_shingles long, same binary, bands array<long>")


def links_within(sets: list[np.ndarray], sides: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pairs of similar sets, enough to connect all that are linked directly or through others.

    If both sides 0 and 1 occur, only pairs across them count.
    """
    sizes = np.array([len(s) for s in sets])
    values, columns, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.cumsum(uses > 1) - 1
    rows = np.repeat(np.arange(len(sets)), sizes)
    kept = uses[columns] > 1
    rows, columns = rows[kept], shared[columns[kept]]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    cuts = np.searchsorted(columns, np.arange(0, (columns[-1] if len(columns) else -1) + 1 + COLUMNS_PER_PRODUCT,
                                              COLUMNS_PER_PRODUCT))
    for start, (low, high) in enumerate(zip(cuts, cuts[1:])):
        present = np.zeros((len(sets), COLUMNS_PER_PRODUCT if len(cuts) > 2 else columns[-1] + 1), np.float32)
        present[rows[low:high], columns[low:high] - start * COLUMNS_PER_PRODUCT] = 1
        common += present @ present.T
    part, whole = SIMILARITY
    both = sizes[:, None] + sizes - common
    similar = whole * common.astype(np.float64) >= part * both.astype(np.float64)
    if sides.any() and not sides.all():
        similar &= sides[:, None] != sides
    np.fill_diagonal(similar, False)
    # A breadth-first walk names one link per newly reached set.
    reached = np.zeros(len(sets), bool)
    for start in range(len(sets)):
        todo = [] if reached[start] else [start]
        reached[start] = True
        while todo:
            at = todo.pop()
            new = np.flatnonzero(similar[at] & ~reached)
            reached[new] = True
            yield from ((at, int(n)) for n in new)
            todo.extend(new.tolist())


def family_blocks(texts: DataFrame) -> DataFrame:
    """How many ``blocks`` each family is cut into, so that none holds too many shingles or texts."""
    most = F.greatest(F.sum("n_shingles") / SHINGLES_PER_BLOCK, F.count(F.lit(1)) / TEXTS_PER_BLOCK)
    return texts.groupBy("family").agg(F.ceil(most).cast("int").alias("blocks"))


def confirmed_links(texts: DataFrame) -> DataFrame:
    """Links (a, b) between similar texts of the same candidate ``family``.

    A family larger than one block is compared block against block, so a task
    holds two blocks at most, whatever the family's size.
    """
    sizes = family_blocks(texts)
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    spread = texts.join(sizes, "family").select("family", "doc_id", "text", own.alias("own"), other.alias("other")) \
        .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, sets, sides = None, [], [], []
        for batch in batches:
            found: list[tuple[int, int]] = []
            for row in batch.to_pylist():
                task = (row["family"], row["low"], row["high"])
                if task != key:
                    found += links_of(ids, sets, sides)
                    key, ids, sets, sides = task, [], [], []
                ids.append(row["doc_id"])
                sets.append(shingles(row["text"]))
                sides.append(row["own"] != row["low"])
            yield as_batch(found)
        yield as_batch(links_of(ids, sets, sides))

    def links_of(ids: list[int], sets: list[np.ndarray], sides: list[bool]) -> list[tuple[int, int]]:
        if len(ids) < 2:
            return []
        return [(ids[a], ids[b]) for a, b in links_within(sets, np.array(sides))]

    def as_batch(found: list[tuple[int, int]]) -> pa.RecordBatch:
        a, b = zip(*found) if found else ([], [])
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    keys = ["family", "low", "high"]
    return spread.repartition(*keys).sortWithinPartitions(*keys) \
        .select(*keys, "own", "doc_id", "text").mapInArrow(compare, "a long, b long")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per ``doc_id``: n_shingles, component_id (the group's smallest id) and kept.

    Documents are linked if their sets of five-word shingles have a Jaccard
    similarity of at least 0.75, and groups join linked documents.  Null or
    wordless texts are linked with nothing.  Rows that repeat an id count as one
    document, represented by any link of theirs; rows without an id are left
    out.  Other columns are ignored.

    Equal sets are joined first, by a hash.  Documents that meet in a band join
    one family through the band's smallest id, so no pairs are listed; texts are
    then compared within families.
    """
    sketches = written(sketch(docs.where(F.col("doc_id").isNotNull())), "sketches")
    sets = sketches.where(F.col("same").isNotNull())
    classes = written(sets.groupBy("same").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")),
        "distinct-sets")
    in_bands = classes.select("doc_id", F.posexplode("bands").alias("band", "value"))
    met = in_bands.groupBy("band", "value").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("most")) \
        .where(F.col("a") < F.col("most")).drop("most")
    families = connected_components(in_bands.join(met, ["band", "value"]).select("a", F.col("doc_id").alias("b")))
    members = written(classes.select("doc_id", "n_shingles").join(
        families.select(F.col("node").alias("doc_id"), F.col("component").alias("family")), "doc_id"), "families")
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(members, "doc_id")
    same = sets.join(classes.select("same", F.col("doc_id").alias("a")), "same").select("a", F.col("doc_id").alias("b"))
    groups = connected_components(confirmed_links(texts).unionAll(same.where(F.col("a") != F.col("b"))))
    return sketches.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles")) \
        .join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left") \
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")) \
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each near-duplicate group, with the columns of ``docs``.

    Repeated rows are dropped too; rows without an id stay.
    """
    removed = near_duplicate_groups(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(removed, "doc_id", "left_anti").select(*docs.columns).dropDuplicates(["doc_id", "text"])
