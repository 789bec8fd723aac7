"""Identify the language of texts with string kernels.

Two texts are alike by the number of character n-grams, of one to three bytes,
that occur in both (a blended-spectrum presence kernel).  Comparing a text with
a few landmark texts places it in a small space (Nystroem's method), where one
ridge regression per language tells that language from the rest.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blendstream.llm.common import id_hash, letter_stream, read_table, text_slices, with_columns

LANDMARKS = 128
TRAINING_ROWS = 4_000
RIDGE = 1e-3
UNKNOWN = "und"
GRAM_CODES = 1 << 24
# Texts whose presence rows form one matrix.
ROWS_PER_PRODUCT = 256

_last_seen = None


def distinct_grams(text: np.ndarray) -> np.ndarray:
    """The distinct n-grams of one to three bytes, each as one number.

    Every place writes its position under its n-gram's number; the places that
    still find their own position there are one per distinct n-gram.
    """
    global _last_seen
    if _last_seen is None:
        _last_seen = np.zeros(GRAM_CODES, np.int32)
    one = text.astype(np.int32)
    two = (one[:-1] << 8) | one[1:]
    codes = np.concatenate([one, two, (two[:-1] << 8) | one[2:]])
    places = np.arange(len(codes), dtype=np.int32)
    _last_seen[codes] = places
    return codes[_last_seen[codes] == places]


@dataclass
class Kernel:
    """The n-grams of the landmark texts: ``presence`` has a row per n-gram, a column per landmark."""

    grams: np.ndarray
    presence: np.ndarray

    def of(self, texts: list[str | None]) -> np.ndarray:
        """Normalised kernel values of each text with each landmark."""
        index = np.full(GRAM_CODES, -1, np.int32) if not hasattr(self, "_index") else self._index
        if not hasattr(self, "_index"):
            index[self.grams] = np.arange(len(self.grams))
            self._index = index
        out = np.empty((len(texts), self.presence.shape[1]), np.float32)
        for first in range(0, len(texts), ROWS_PER_PRODUCT):
            stream, starts = letter_stream(texts[first:first + ROWS_PER_PRODUCT])
            rows = np.zeros((len(starts) - 1, len(self.grams)), np.float32)
            sizes = np.empty(len(rows))
            for i in range(len(rows)):
                grams = distinct_grams(stream[starts[i]:starts[i + 1]])
                known = index[grams]
                rows[i, known[known >= 0]] = 1
                sizes[i] = len(grams)
            out[first:first + len(rows)] = rows @ self.presence / np.sqrt(sizes)[:, None]
        return out


@dataclass
class LanguageModel:
    """``weights`` turns kernel values into one score per language."""

    kernel: Kernel
    languages: list[str]
    weights: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        scores = self.kernel.of(texts) @ self.weights
        best = scores.argmax(1)
        letters = [t is not None and any(map(str.isalpha, t)) for t in texts]
        names = [self.languages[b] if known else UNKNOWN for b, known in zip(best, letters)]
        values = np.clip(scores[np.arange(len(texts)), best], 0, 1)
        return names, [float(v) if known else 0.0 for v, known in zip(values, letters)]


def sampled(labelled: DataFrame, counts: dict[str, int], rows: int, seed: int) -> DataFrame:
    """About ``rows`` rows, equally many of each language as far as there are, chosen by a hash of the id."""
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id")), 11) * F.lit(2.0 ** -53)
    share = F.lit(0.0)
    for language, count in counts.items():
        share = F.when(F.col("lang") == language, min(1.0, rows / len(counts) / count)).otherwise(share)
    return labelled.where(place < share)


def fit(labelled: DataFrame, landmarks: int = LANDMARKS, training_rows: int = TRAINING_ROWS,
        ridge: float = RIDGE) -> LanguageModel | None:
    """Learn from rows with ``doc_id``, ``text`` and ``lang``; None if there are no labelled texts.

    Learns from about ``training_rows`` texts, of which ``landmarks`` others serve for comparison.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().orderBy("lang").collect()}
    if not counts:
        return None

    def grams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_slices(batches):
            yield pa.RecordBatch.from_pydict(
                {"grams": [np.sort(distinct_grams(letter_stream([t])[0])).tobytes() for t in texts]})

    found = sampled(labelled, counts, landmarks, 1).select("text").mapInArrow(grams, "grams binary").collect()
    if not found:
        found = labelled.select("text").limit(landmarks).mapInArrow(grams, "grams binary").collect()
    sets = [np.frombuffer(g, np.int32) for g in sorted(bytes(r["grams"]) for r in found)]
    known = np.unique(np.concatenate(sets))
    presence = np.zeros((len(known), len(sets)), np.float32)
    for i, s in enumerate(sets):
        presence[np.searchsorted(known, s), i] = 1 / np.sqrt(len(s))
    kernel = Kernel(known, presence)

    def values(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            yield pa.RecordBatch.from_pydict({"lang": batch.column("lang"),
                                              "row": [r.tobytes() for r in kernel.of(texts)]})

    rows = sampled(labelled, counts, training_rows, 2).select("text", "lang") \
        .mapInArrow(values, "lang string, row binary").collect()
    if not rows:
        rows = labelled.select("text", "lang").limit(training_rows).mapInArrow(values, "lang string, row binary").collect()
    rows.sort(key=lambda r: (r["lang"], bytes(r["row"])))
    data = np.array([np.frombuffer(r["row"], np.float32) for r in rows], float)
    languages = list(counts)
    wanted = np.array([[r["lang"] == name for name in languages] for r in rows], float)
    # Nystroem: scale by the inverse root of the landmarks' own kernel matrix.
    size, vectors = np.linalg.eigh(presence.T.astype(float) @ presence)
    keep = size > 1e-6 * size[-1]
    to_space = vectors[:, keep] / np.sqrt(size[keep])
    placed = data @ to_space
    solved = np.linalg.solve(placed.T @ placed + ridge * len(rows) * np.eye(placed.shape[1]), placed.T @ wanted)
    return LanguageModel(kernel, languages, (to_space @ solved).astype(np.float32))


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to ``docs``, from the whole of each text.

    A null text, one without any letter, or any text if there is no model, is ``und``
    with score 0.  Columns of those names are replaced; all others stay.
    """
    kept = docs.drop("lang_pred", "score")
    schema = with_columns(kept, "lang_pred string, score double")

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            names, scores = model.predict(texts) if model else ([UNKNOWN] * len(texts), [0.0] * len(texts))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             [*batch.schema.names, "lang_pred", "score"])

    return kept.mapInArrow(predict, schema)


def learnable(docs: DataFrame) -> DataFrame:
    """The three quarters of the documents from which the classifier may learn."""
    return docs.where(id_hash(modulus=4) != 2).select("doc_id", "text", "lang")


def identified_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read_table(spark, folder, "documents")
    found = identify(docs.select("doc_id", "text"), fit(learnable(docs)))
    return found.select("doc_id", (id_hash(modulus=4) == 2).alias("held_out"), "lang_pred", "score")


def with_known_language(docs: DataFrame) -> DataFrame:
    """The documents whose language can be told, with their own columns."""
    found = identify(docs, fit(learnable(docs)))
    return found.where(F.col("lang_pred") != UNKNOWN).select(*docs.columns)
