"""Nearest-neighbour search over learned partitions.

A sample of the vectors gives a neighbour graph.  The graph is divided into
equally large parts that cut few neighbours apart, and a small classifier learns
to tell from a vector in which parts its neighbours lie.  All vectors are filed
under their most probable part; a query looks into its several most probable
parts, and what it finds there is ranked by the exact measure.  A query that finds
too few vectors there looks into all parts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blendstream.llm.common import read_table, with_columns, written
from blendstream.llm.vectors import lengths, matrix, usable

SAMPLE_ROWS = 6_000
ROWS_PER_PART = 3_000
LEAST_PARTS, MOST_PARTS = 16, 64
# Sampled vectors from which a part is learned, at least.
ROWS_TO_LEARN = 64
GRAPH_NEIGHBOURS = 12
QUERY_EVERY = 20
NEIGHBOURS = 20
FOUND = "query_id long, rank int, vec_id long, score double"
TARGET_RECALL = 0.97
# Candidates and queries that one searching task holds.
CANDIDATES_PER_BLOCK, QUERIES_PER_BLOCK = 16_384, 4_096
QUERIES_PER_STRIP = 256


def nearest_in_sample(sample: np.ndarray, count: int) -> np.ndarray:
    """Each sampled vector's ``count`` others of largest inner product."""
    out = np.empty((len(sample), count), np.int64)
    for start in range(0, len(sample), 512):
        near = sample[start:start + 512] @ sample.T
        near[np.arange(len(near)), start + np.arange(len(near))] = -np.inf
        out[start:start + 512] = np.argpartition(-near, count - 1, axis=1)[:, :count]
    return out


def balanced_parts(sample: np.ndarray, near: np.ndarray, parts: int, rounds: int = 8) -> np.ndarray:
    """Divide the neighbour graph into ``parts`` (a power of two) of nearly equal size.

    Starts from halves along the direction of largest spread, halved again; then
    vectors move, those that gain most first, to the part that holds most of their
    neighbours, while it has room.
    """
    part = np.zeros(len(sample), np.int64)
    for level in range(parts.bit_length() - 1):
        new = part * 2
        for p in range(1 << level):
            rows = np.flatnonzero(part == p)
            if len(rows) > 1:
                centred = sample[rows] - sample[rows].mean(0)
                along = centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1]
                new[rows[np.argsort(along, kind="stable")[len(rows) // 2:]]] += 1
        part = new
    room = int(1.05 * len(sample) / parts) + 1
    both = np.concatenate([near, np.tile(np.arange(len(near))[:, None], near.shape[1])]), np.concatenate(
        [np.tile(np.arange(len(near))[:, None], near.shape[1]), near])
    for _ in range(rounds):
        held = np.zeros((len(sample), parts))
        np.add.at(held, (both[1].ravel(), part[both[0].ravel()]), 1)
        size = np.bincount(part, minlength=parts)
        best = held.argmax(1)
        gain = held[np.arange(len(sample)), best] - held[np.arange(len(sample)), part]
        for row in np.argsort(-gain, kind="stable")[:np.count_nonzero(gain > 0)]:
            if size[best[row]] < room:
                size[part[row]] -= 1
                size[best[row]] += 1
                part[row] = best[row]
    return part


@dataclass
class Router:
    """A softmax classifier over parts, and how many parts a query looks into."""

    weights: np.ndarray
    probes: int

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        return np.hstack([unit, np.ones((len(unit), 1))]) @ self.weights

    def best(self, vectors: np.ndarray, count: int) -> np.ndarray:
        return np.argsort(-self.scores(vectors), axis=1, kind="stable")[:, :count]


def learn_router(sample: np.ndarray, parts: int, recall: float, steps: int = 300) -> Router:
    """Learn the parts of the sample's neighbours, then the fewest probes that reach ``recall`` on the sample."""
    near = nearest_in_sample(sample, min(GRAPH_NEIGHBOURS, len(sample) - 1))
    part = balanced_parts(sample, near, parts)
    wanted = np.zeros((len(sample), parts))
    np.add.at(wanted, (np.repeat(np.arange(len(sample)), near.shape[1] + 1),
                       np.hstack([part[near], part[:, None]]).ravel()), 1 / (near.shape[1] + 1))
    router = Router(np.zeros((sample.shape[1] + 1, parts)), parts)
    data = np.hstack([sample / np.linalg.norm(sample, axis=1, keepdims=True), np.ones((len(sample), 1))])
    speed = np.zeros_like(router.weights)
    for _ in range(steps):
        chance = np.exp((scores := data @ router.weights) - scores.max(1, keepdims=True))
        chance /= chance.sum(1, keepdims=True)
        speed = 0.9 * speed + data.T @ (wanted - chance) / len(sample)
        router.weights = router.weights + 4.0 * speed
    order = router.best(sample, parts)
    filed = order[:, 0]
    truth = nearest_in_sample(sample, min(NEIGHBOURS, len(sample) - 1))
    # The place, in each query's order of parts, of the part that holds each true neighbour.
    place = np.argsort(order, axis=1)[np.arange(len(sample))[:, None], filed[truth]]
    reached = np.cumsum(np.bincount(place.ravel(), minlength=parts)) / place.size
    router.probes = int(np.searchsorted(reached, recall)) + 1
    return router


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, count: int = NEIGHBOURS,
                       recall: float = TARGET_RECALL, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The ``count`` nearest vectors found for each query: query_id, rank, vec_id, score.

    ``vectors`` and ``queries`` have ``vec_id`` and ``embedding``.  Nearness is the inner
    product in double precision; ties go to the smaller id, and a vector is never
    its own neighbour.  Vectors that are null, zero, or hold null or non-finite
    components take no part; a repeated row counts once.  Vectors of different lengths
    have no inner product, so each length is searched by itself.  Other columns are ignored.

    The partitions are learned from about ``sample_rows`` vectors, chosen by a hash;
    every vector is filed and searched.  ``recall`` is the share of true neighbours
    that the sample itself finds again.  A query gets fewer than ``count`` rows only
    if there are fewer other vectors.
    """
    good = written(usable(vectors).distinct(), "search-vectors")
    asked = usable(queries).distinct()
    found = [neighbours_of_length(*(v.where(F.size("embedding") == dimension) for v in (good, asked)), dimension, total, count,
                                  recall, sample_rows) for dimension, total in lengths(good).items()]
    return reduce(DataFrame.unionAll, found) if found else good.sparkSession.createDataFrame([], FOUND)


def neighbours_of_length(good: DataFrame, asked: DataFrame, dimension: int, total: int, count: int, recall: float,
                         sample_rows: int) -> DataFrame:
    """:func:`nearest_neighbours` of ``total`` usable vectors of one length."""
    place = F.shiftrightunsigned(F.xxhash64("vec_id"), 11) * F.lit(2.0 ** -53)
    rows = good.where(place < min(1.0, sample_rows / max(1, total))).orderBy("vec_id").select("embedding").toArrow()
    sample = matrix(rows.column("embedding"), dimension)
    wanted_parts = min(MOST_PARTS, max(LEAST_PARTS, total // ROWS_PER_PART), len(sample) // ROWS_TO_LEARN)
    parts = 1 << max(0, wanted_parts.bit_length() - 1) if wanted_parts else 1
    router = learn_router(sample, parts, recall) if parts > 1 else Router(np.zeros((dimension + 1, 1)), 1)

    def filed(data: DataFrame, probes: int) -> DataFrame:
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                best = router.best(matrix(batch.column("embedding"), dimension), probes)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(best.tolist(), pa.list_(pa.int32()))],
                                                 ["vec_id", "embedding", "parts"])
        found = data.mapInArrow(run, with_columns(good, "parts array<int>"))
        return written(found.select("vec_id", "embedding", F.explode("parts").alias("part")), "filed-vectors")

    index = filed(good, 1)

    def blocks(data: DataFrame, size: int, name: str) -> DataFrame:
        return data.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / size).cast("int").alias(name))

    def search(asking: pa.Table, candidates: pa.Table) -> pa.Table:
        found = [best_of(asking.slice(s, QUERIES_PER_STRIP), candidates) for s in range(0, len(asking), QUERIES_PER_STRIP)]
        return pa.concat_tables(found) if found else empty

    empty = pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})

    def best_of(asking: pa.Table, candidates: pa.Table) -> pa.Table:
        ids, values = candidates.column("vec_id").to_numpy(), matrix(candidates.column("embedding"), dimension)
        asked_ids, asked_values = asking.column("vec_id").to_numpy(), matrix(asking.column("embedding"), dimension)
        if not len(ids):
            return empty
        near, found = asked_values @ values.T, []
        near[asked_ids[:, None] == ids] = -np.inf
        # A little below the last place, so that ties are settled on exactly summed scores.
        last = -np.partition(-near, min(count, len(ids)) - 1, axis=1)[:, min(count, len(ids)) - 1]
        for i, (query, value) in enumerate(zip(asked_ids, asked_values)):
            some = np.flatnonzero((near[i] >= last[i] - 1e-9 * (1 + abs(last[i]))) & (near[i] > -np.inf))
            score = (values[some] * value).sum(1)
            top = np.lexsort((ids[some], -score))[:count]
            found.append((np.full(len(top), query), ids[some[top]], score[top]))
        return pa.table(dict(zip(["query_id", "vec_id", "score"], map(np.concatenate, zip(*found)))))

    def nearest(routed: DataFrame) -> DataFrame:
        # Parts are few, so their numbers of blocks can go to every task.
        grid = F.broadcast(blocks(index, CANDIDATES_PER_BLOCK, "columns").join(blocks(routed, QUERIES_PER_BLOCK, "rows"), "part"))

        def dealt(data: DataFrame, own: str, other: str) -> DataFrame:
            return data.join(grid, "part").select(
                "part", F.pmod(F.xxhash64("vec_id"), F.col(own)).cast("int").alias(own),
                F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other), "vec_id", "embedding")

        keys = ["part", "rows", "columns"]
        found = dealt(routed, "rows", "columns").groupBy(*keys).cogroup(dealt(index, "columns", "rows").groupBy(*keys)) \
            .applyInArrow(search, "query_id long, vec_id long, score double")
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count) \
            .select("query_id", "rank", "vec_id", "score")

    found = nearest(filed(asked, router.probes))
    if router.probes >= parts:
        return found
    found = written(found, "neighbours")
    complete = found.where(F.col("rank") == count).select(F.col("query_id").alias("vec_id"))
    short = written(asked.join(complete, "vec_id", "left_anti"), "short-queries")
    if short.isEmpty():
        return found
    return found.join(complete.withColumnRenamed("vec_id", "query_id"), "query_id", "left_semi") \
        .select(*found.columns).unionAll(nearest(filed(short, parts)))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every vector whose id is divisible by 20."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))
