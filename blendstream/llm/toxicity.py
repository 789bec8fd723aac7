"""Find toxic texts with a chain of linear classifiers.

The chain predicts its categories one after another, and each classifier also
sees the probabilities of the categories before it.  In training those
probabilities come from models that had not seen the row (out-of-fold), so a
later model learns how far the earlier ones can be trusted.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blendstream.llm.common import letter_stream, read_table, text_slices, with_columns, written

CATEGORIES = ("quality", "toxic")
TRAINING_ROWS = 8_000
FEATURES_PER_CATEGORY = 384
FOLDS = 3
GRAM_BYTES = 5
HASH_BITS = 20
# Clean texts score near 0, so this finds texts with a single toxic word without catching clean ones.
THRESHOLD = 0.3


def gram_hashes(stream: np.ndarray) -> np.ndarray:
    """A hash of the five bytes from each place of a text."""
    value = np.zeros(max(0, len(stream) - GRAM_BYTES + 1), np.uint32)
    for i in range(GRAM_BYTES):
        value = value * np.uint32(0x01000193) + stream[i:i + len(value)]
    value *= np.uint32(0x9E3779B1)
    return value >> np.uint32(32 - HASH_BITS)


def features_of(texts: list[str | None], index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct (text, feature) pairs; ``index`` gives each hash's feature or -1."""
    stream, starts = letter_stream(texts)
    found = index[gram_hashes(stream)]
    places = np.flatnonzero(found >= 0)
    text = np.searchsorted(starts, places, "right") - 1
    inside = places + GRAM_BYTES <= starts[text + 1]
    pairs = np.unique(text[inside].astype(np.int64) << HASH_BITS | found[places[inside]])
    return pairs >> HASH_BITS, pairs & ((1 << HASH_BITS) - 1)


def logistic(data: np.ndarray, wanted: np.ndarray, ridge: float = 0.1, steps: int = 8) -> np.ndarray:
    """Ridge-penalised logistic regression by Newton's method; the last column of ``data`` is constant."""
    weights = np.zeros(data.shape[1])
    penalty = np.full(data.shape[1], ridge)
    penalty[-1] = 1e-6
    for _ in range(steps):
        chance = sigmoid(data @ weights)
        curve = (chance * (1 - chance) + 1e-6).astype(data.dtype)
        slope = data.T @ (wanted - chance) - penalty * weights
        weights += np.linalg.solve((data * curve[:, None]).T @ data + np.diag(penalty), slope)
    return weights


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Chain:
    """``weights[i]``: for each feature, then the i categories before, then a constant."""

    categories: list[str]
    index: np.ndarray
    weights: list[np.ndarray]

    def predict(self, texts: list[str | None]) -> np.ndarray:
        """One column of probabilities per category."""
        text, feature = features_of(texts, self.index)
        out = np.zeros((len(texts), len(self.categories)))
        for i, weights in enumerate(self.weights):
            count = len(weights) - i - 1
            total = np.bincount(text, weights[feature], len(texts)) + out[:, :i] @ weights[count:count + i] + weights[-1]
            out[:, i] = sigmoid(total)
        return out


def fit_chain(docs: DataFrame, labels: DataFrame, categories: Sequence[str] = CATEGORIES,
              training_rows: int = TRAINING_ROWS, features: int = FEATURES_PER_CATEGORY,
              folds: int = FOLDS) -> Chain | None:
    """Learn from the texts of ``docs`` that ``labels`` covers with a 0/1 column per category.

    Uses about ``training_rows`` rows of ``labels``, chosen by a hash of the id.  Rows
    with a null text or label are left out; with none left the result is None.
    The features are the ``features`` five-byte strings per category whose presence
    depends most on it (chi-squared).
    """
    names = list(categories)
    known = F.col("doc_id").isNotNull()
    for name in names:
        known = known & F.col(name).isin(0, 1)
    labels = labels.where(known).select(F.col("doc_id").cast("long"), *[F.col(n).cast("int").alias(n) for n in names])
    rows = labels.count()
    if not rows:
        return None
    place = F.shiftrightunsigned(F.xxhash64(F.lit(3), F.col("doc_id")), 11) * F.lit(2.0 ** -53)
    # The labels taken are few by the parameter above, so they can go to every task.
    taken = F.broadcast(labels.where(place < training_rows / rows))
    sample = written(docs.select("doc_id", "text").where(F.col("text").isNotNull()).join(taken, "doc_id"),
                     "toxicity-sample")

    def spread(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """In how many texts each hash occurs, over all and over each category."""
        every = np.arange(1 << HASH_BITS, dtype=np.int32)
        counts = np.zeros((len(names) + 1, 1 << HASH_BITS), np.int64)
        for batch, texts in text_slices(batches):
            text, feature = features_of(texts, every)
            counts[0] += np.bincount(feature, minlength=len(every))
            for i, name in enumerate(names):
                counts[i + 1] += np.bincount(feature[batch.column(name).to_numpy()[text] == 1], minlength=len(every))
        some = np.flatnonzero(counts[0])
        yield pa.RecordBatch.from_arrays([pa.array(some), *[pa.array(c[some]) for c in counts]],
                                         ["gram", "n", *[f"n{i}" for i in range(len(names))]])

    columns = ", ".join(f"n{i} long" for i in range(len(names)))
    by_gram = sample.mapInArrow(spread, f"gram long, n long, {columns}").groupBy("gram") \
        .agg(F.sum("n").alias("n"), *[F.sum(f"n{i}").alias(f"n{i}") for i in range(len(names))])
    totals = sample.agg(F.count(F.lit(1)).alias("all"), *[F.sum(n).alias(n) for n in names]).first()
    if not totals["all"]:
        return None
    chosen: set[int] = set()
    for i, name in enumerate(names):
        expected = F.col("n") * (totals[name] / totals["all"])
        gap = F.pow(F.col(f"n{i}") - expected, 2) / F.greatest(expected * (1 - F.col("n") / (totals["all"] + 1)), F.lit(1.0))
        best = by_gram.where(F.col("n") > 1).select("gram", gap.alias("gap")).orderBy(F.desc("gap"), "gram").limit(features)
        chosen.update(r["gram"] for r in best.collect())
    index = np.full(1 << HASH_BITS, -1, np.int32)
    index[sorted(chosen)] = np.arange(len(chosen))

    def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            text, feature = features_of(texts, index)
            cuts = np.searchsorted(text, np.arange(1, len(texts)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *[batch.column(n) for n in names],
                 pa.array([f.astype(np.int32).tobytes() for f in np.split(feature, cuts)], pa.binary())],
                ["doc_id", *names, "features"])

    kinds = ", ".join(f"{n} int" for n in names)
    seen = sample.select(F.col("doc_id").cast("long"), "text", *names) \
        .mapInArrow(rows_of, f"doc_id long, {kinds}, features binary").collect()
    seen.sort(key=lambda r: (r["doc_id"] is None, r["doc_id"], bytes(r["features"])))
    data = np.zeros((len(seen), len(chosen)), np.float32)
    for i, row in enumerate(seen):
        data[i, np.frombuffer(row["features"], np.int32)] = 1
    constant, earlier = np.ones((len(seen), 1), np.float32), np.zeros((len(seen), 0), np.float32)
    fold, weights = np.arange(len(seen)) % folds, []
    for name in names:
        wanted = np.array([r[name] for r in seen], float)
        full = np.hstack([data, earlier, constant])
        weights.append(logistic(full, wanted))
        if name != names[-1]:
            unseen = np.zeros((len(seen), 1), np.float32)
            for k in range(folds):
                if (fold != k).any():
                    unseen[fold == k, 0] = sigmoid(full[fold == k] @ logistic(full[fold != k], wanted[fold != k]))
            earlier = np.hstack([earlier, unseen])
    return Chain(names, index, weights)


def score_toxicity(docs: DataFrame, chain: Chain | None, threshold: float = THRESHOLD) -> DataFrame:
    """Add ``toxicity`` (0 to 1, the chain's last category) and ``is_toxic`` to ``docs``.

    Whole texts are scored.  A null or empty text, or any text if there is no
    chain, has toxicity 0.  Columns of those names are replaced; all others stay.
    """
    kept = docs.drop("toxicity", "is_toxic")
    schema = with_columns(kept, "toxicity double, is_toxic boolean")

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            values = chain.predict(texts)[:, -1] if chain else np.zeros(len(texts))
            values[[not t for t in texts]] = 0
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(values), pa.array(values >= threshold)],
                                             [*batch.schema.names, "toxicity", "is_toxic"])

    return kept.mapInArrow(score, schema)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document: doc_id, toxicity, toxic, and kept (not toxic)."""
    docs = read_table(spark, folder, "documents")
    chain = fit_chain(docs, read_table(spark, folder, "labels"))
    return score_toxicity(docs.select("doc_id", "text"), chain).select(
        "doc_id", "toxicity", F.col("is_toxic").alias("toxic"), (~F.col("is_toxic")).alias("kept"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are not toxic, with their own columns."""
    return score_toxicity(docs, fit_chain(docs, labels)).where(~F.col("is_toxic")).select(*docs.columns)
