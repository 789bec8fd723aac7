"""Link embedding vectors of nearly equal direction, comparing tile by tile.

Vectors are turned so that the directions in which they differ most come first.
A tile of dot products starts with those leading dimensions; the lengths of the
remaining parts bound what they can still add, and pairs that cannot reach the
threshold are dropped before the next dimensions are read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blendstream.llm.common import read_table, written
from blendstream.llm.components import connected_components
from blendstream.llm.vectors import lengths, matrix, usable

THRESHOLD = 0.9
VECTORS_PER_TILE = 8_192
ROWS_PER_STRIP = 512
# Shares of the dimensions after which pairs are dropped.
STAGES = (0.25, 0.5, 1.0)
PAIRS_PER_STEP = 200_000
# Pairs that a task keeps before it merges them into groups.
PAIRS_HELD = 2_000_000
# More than the rounding error of single-precision products of unit vectors.
SLACK = 1e-5


def principal_axes(vectors: DataFrame, dimension: int) -> np.ndarray:
    """Orthogonal axes of all vectors' directions, the one of largest spread first."""

    def moments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dimension, dimension))
        for batch in batches:
            unit = directions(matrix(batch.column("embedding"), dimension))
            total += unit.T @ unit
        yield pa.RecordBatch.from_pydict({"total": [total.tobytes()]})

    # One small matrix per task.
    parts = vectors.select("embedding").mapInArrow(moments, "total binary").toLocalIterator()
    total = sum((np.frombuffer(p["total"]).reshape(dimension, dimension) for p in parts), np.zeros((dimension, dimension)))
    return np.linalg.eigh(total)[1][:, ::-1]


def directions(values: np.ndarray) -> np.ndarray:
    values = values / np.abs(values).max(1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def similar_pairs(left: np.ndarray, right: np.ndarray, axes: np.ndarray, threshold: float,
                  same: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of pairs whose cosine is at least ``threshold``, strip by strip.

    With ``same``, the two are one tile and each pair is given once.
    """
    dimension = left.shape[1]
    ends = [max(1, round(share * dimension)) for share in STAGES]
    turned = [(m @ axes).astype(np.float32) for m in (left, right)]
    rest = [[np.sqrt(np.maximum(0, 1 - (m[:, :end] ** 2).sum(1))) for end in ends] for m in turned]
    for top in range(0, len(left), ROWS_PER_STRIP):
        rows = slice(top, top + ROWS_PER_STRIP)
        first = top if same else 0
        partial = turned[0][rows, :ends[0]] @ turned[1][first:, :ends[0]].T
        bound = partial + rest[0][0][rows, None] * rest[1][0][None, first:]
        found_a, found_b = np.nonzero(bound >= threshold - SLACK)
        sums = partial[found_a, found_b]
        found_a, found_b = found_a + top, found_b + first
        if same:
            once = found_a < found_b
            found_a, found_b, sums = found_a[once], found_b[once], sums[once]
        for start in range(0, len(found_a), PAIRS_PER_STEP):
            a, b, total = (x[start:start + PAIRS_PER_STEP] for x in (found_a, found_b, sums))
            for stage in range(1, len(ends)):
                part = slice(ends[stage - 1], ends[stage])
                total = total + np.einsum("ij,ij->i", turned[0][a, part], turned[1][b, part])
                alive = total + rest[0][stage][a] * rest[1][stage][b] >= threshold - SLACK
                a, b, total = a[alive], b[alive], total[alive]
            exact = np.einsum("ij,ij->i", left[a], right[b]) >= threshold
            yield a[exact], b[exact]


def roots_of(root: np.ndarray, pairs: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The smallest row number that each row reaches through ``pairs`` and the groups in ``root``."""
    rows = np.arange(len(root))
    pairs = [*pairs, (rows, root)]
    root = root.copy()
    while True:
        before = root.copy()
        for a, b in pairs:
            low = np.minimum(root[a], root[b])
            np.minimum.at(root, a, low)
            np.minimum.at(root, b, low)
        root = root[root]
        if (root == before).all():
            return root


def tile_links(classes: DataFrame, dimension: int, total: int, threshold: float) -> DataFrame:
    """The links of ``total`` distinct vectors (id, embedding, copies) of one length: id, links and root.

    ``root`` is the smallest linked id that was found in the same pair of tiles.
    """
    axes = principal_axes(classes, dimension)
    tiles = max(1, -(-total // VECTORS_PER_TILE))
    own = F.pmod(F.xxhash64("id"), F.lit(tiles)).cast("int")
    spread = classes.select("id", "copies", "embedding", own.alias("own"),
                            F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))).alias("other")) \
        .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))

    def compare(table: pa.Table) -> pa.Table:
        ids, copies = table.column("id").to_numpy(), table.column("copies").to_numpy()
        unit = directions(matrix(table.column("embedding"), dimension))
        low = np.flatnonzero(table.column("own").to_numpy() == table.column("low")[0].as_py())
        same = table.column("low")[0] == table.column("high")[0]
        high = low if same else np.setdiff1d(np.arange(len(ids)), low)
        links, root, held, waiting = np.zeros(len(ids), np.int64), np.arange(len(ids)), 0, []
        for a, b in similar_pairs(unit[low], unit[high], axes, threshold, same):
            a, b = low[a], high[b]
            links += np.bincount(a, copies[b], len(ids)).astype(np.int64) + np.bincount(b, copies[a], len(ids)).astype(np.int64)
            waiting.append((a, b))
            held += len(a)
            if held > PAIRS_HELD:  # merge groups as they are found, so that close tiles don't pile up pairs
                root, held, waiting = roots_of(root, waiting), 0, []
        root = roots_of(root, waiting)
        linked = np.flatnonzero(links)
        return pa.table({"id": ids[linked], "links": links[linked], "root": ids[root[linked]]})

    return written(spread.groupBy("low", "high").applyInArrow(compare, "id long, links long, root long"), "vector-links")


def vector_links(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id (smallest reachable id) and kept.

    Vectors are linked if their cosine, in double precision, is at least
    ``threshold``.  Null and zero vectors and those with null or non-finite
    components are linked with nothing, and so are vectors of different lengths.  Equal vectors are compared once and
    counted as often as they occur.  Rows that repeat an id count as one vector
    if they are equal.  Other columns are ignored.

    Each tile meets every other, so the products grow with the square of the
    number of distinct vectors; links are counted where they are found, and only
    enough of them to connect each group leave the task.
    """
    good = usable(vectors).distinct()
    classes = written(good.groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")),
                      "distinct-vectors")
    links = classes.select("id", F.lit(0).cast("long").alias("links"), F.col("id").alias("root")).limit(0)
    for dimension, total in lengths(classes).items():
        links = links.unionAll(tile_links(classes.where(F.size("embedding") == dimension), dimension, total, threshold))
    same_vector = good.join(classes, "embedding").select("vec_id", "id", "copies")
    members = written(same_vector, "vector-classes")
    groups = connected_components(links.select(F.col("id").alias("a"), F.col("root").alias("b")).unionAll(
        members.select(F.col("id").alias("a"), F.col("vec_id").alias("b"))))
    counts = members.join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left") \
        .groupBy("vec_id").agg(F.sum(F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    found = counts.join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
    return vectors.select(F.col("vec_id").cast("long")).distinct().join(found, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id")) \
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The links and groups of all embeddings."""
    return vector_links(read_table(spark, folder, "embeddings"))
