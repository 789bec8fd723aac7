"""Shared pieces of the training-data operators: tables, batches of texts, groups."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blendstream.session import new_run_dir

# Words are runs of anything but ASCII white space (space and U+0009 to U+000D).
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Texts are handled in slices of about this many bytes, so that a worker's
# arrays stay small however many rows Arrow puts in a batch.
SLICE_BYTES = 2_000_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of a data folder, on any storage Spark reads."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, name: str, options: dict[str, int] | None = None) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and go on from the written table.

    For an intermediate that is used more than once: it is computed once, and a
    lost executor re-reads it.  ``options`` are those of the Parquet writer.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.options(**(options or {})).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_columns(df: DataFrame, columns: str) -> StructType:
    """The schema of ``df`` followed by ``columns``, as in ``"score double"``."""
    return StructType(df.schema.fields + StructType.fromDDL(columns).fields)


def id_hash(col: str = "doc_id", modulus: int = 4) -> Column:
    """crc32 of an id written as text, modulo ``modulus``: a stable split of documents."""
    return F.crc32(F.coalesce(F.col(col).cast("string"), F.lit(""))) % modulus


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, list[str | None]]]:
    """Cut Arrow batches into slices of about ``limit`` bytes of text, each with its texts."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        cuts = (np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // limit)) + 1).tolist()
        for start, end in zip([0, *cuts], [*cuts, len(batch)]):
            if start < end:
                part = batch.slice(start, end - start)
                yield part, part.column(column).to_pylist()


def words(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8, with A-Z in lower case."""
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


# Lower-cases A-Z, keeps a-z and all non-ASCII bytes, and turns the rest into spaces.
LETTER_BYTES = np.array([b if b >= 128 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32
                         for b in range(256)], np.uint8)


def letter_stream(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, and each text's start in it.

    Letters are in lower case, every other run of characters is one space, and
    each text has a space before and after it.
    """
    parts = []
    for text in texts:
        raw = (text or "").lower().encode("utf-8", "surrogatepass")
        parts.append(b" " + b" ".join(raw.translate(LETTER_BYTES.tobytes()).split()) + b" ")
    starts = np.cumsum([0] + [len(p) for p in parts])
    return np.frombuffer(b"".join(parts), np.uint8), starts


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The Arrow file system of a path or URI, and the path within it."""
    if "://" not in path and path.startswith("file:"):
        path = "file://" + path[len("file:"):]
    return fs.FileSystem.from_uri(path)


def new_file(folder: str, suffix: str) -> tuple[fs.FileSystem, str, str]:
    """A file name in ``folder`` that no other task attempt uses: (file system, path in it, full name)."""
    name = f"{folder}/{uuid.uuid4().hex}{suffix}"
    system, inner = file_system(name)
    system.create_dir(inner.rpartition("/")[0], recursive=True)
    return system, inner, name
