"""Write token ids as Arrow IPC files of equal-length sequences, and read them back.

Each file holds record batches with three columns:

- ``input_ids``: fixed-size lists of ids, so sequence ``i`` lies at a computed
  place and can be memory-mapped without copying;
- ``mask``: fixed-size lists of booleans, true for real ids, false for padding;
- ``documents``: the documents that end in the sequence, each with its id and
  the place after its last token.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blendstream.llm.common import file_system, new_file, read_table, text_slices, written
from blendstream.llm.tokens import default_vocabulary, encoder
from blendstream.session import new_run_dir

SEQUENCE_LENGTH = 1024
SEQUENCES_PER_BATCH = 512
END_OF_DOCUMENT = 2
DOCUMENT = pa.struct([("doc_id", pa.int64()), ("end", pa.int32())])


def file_schema(length: int, dtype: np.dtype) -> pa.Schema:
    return pa.schema([("input_ids", pa.list_(pa.from_numpy_dtype(dtype), length)),
                      ("mask", pa.list_(pa.bool_(), length)), ("documents", pa.list_(DOCUMENT))])


class SequenceWriter:
    """Appends documents to one file, a batch of sequences at a time."""

    def __init__(self, folder: str, length: int, dtype: np.dtype) -> None:
        self.system, self.inner, self.name = new_file(folder, ".arrow")
        self.length, self.dtype, self.schema = length, dtype, file_schema(length, dtype)
        self.sink = self.system.open_output_stream(self.inner)
        self.writer = pa.ipc.new_file(self.sink, self.schema)
        self.buffer, self.held, self.ends = [], 0, []
        self.tokens = self.documents = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.buffer.append(ids)
        self.held += len(ids)
        self.ends.append((doc_id, self.held))
        self.tokens += len(ids)
        self.documents += 1
        if self.held >= self.length * SEQUENCES_PER_BATCH:
            self._flush(self.held // self.length * self.length)

    def _flush(self, count: int) -> None:
        """Write the first ``count`` held ids; a part sequence at the end is padded."""
        ids = np.concatenate(self.buffer) if self.buffer else np.empty(0, self.dtype)
        now, later = ids[:count], ids[count:]
        rows = -(-count // self.length)
        padded = np.zeros(rows * self.length, self.dtype)
        padded[:count] = now
        done = [e for e in self.ends if e[1] <= count]
        per_row = np.bincount([(end - 1) // self.length for _, end in done], minlength=rows) if done else np.zeros(rows)
        documents = pa.ListArray.from_arrays(
            np.concatenate([[0], np.cumsum(per_row)]).astype(np.int32),
            pa.array([{"doc_id": d, "end": (end - 1) % self.length + 1} for d, end in done], DOCUMENT))
        arrays = [pa.FixedSizeListArray.from_arrays(pa.array(padded), self.length),
                  pa.FixedSizeListArray.from_arrays(pa.array(np.arange(len(padded)) < count), self.length), documents]
        for start in range(0, rows, SEQUENCES_PER_BATCH):
            self.writer.write_batch(pa.RecordBatch.from_arrays(
                [a.slice(start, SEQUENCES_PER_BATCH) for a in arrays], schema=self.schema))
        self.buffer, self.held = [later], len(later)
        self.ends = [(d, end - count) for d, end in self.ends[len(done):]]

    def close(self) -> None:
        if self.held:
            self._flush(self.held)
        self.writer.close()
        self.sink.close()


def write_token_files(docs: DataFrame, vocabulary: str, folder: str, length: int = SEQUENCE_LENGTH,
                      end_id: int = END_OF_DOCUMENT, dtype: str = "<u2") -> DataFrame:
    """Write every document's ids, ``end_id`` after each, in ascending ``doc_id`` over all files.

    Returns the manifest: one row per file with its path, its number of tokens and
    documents, and ``start``, the tokens in the files before it.  ``dtype`` must
    hold every id of the vocabulary.  Null texts are empty; null ids come
    first, and repeated ids follow each other.  A lost task writes a new file,
    and only files in the manifest count.
    """

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind, writer = np.dtype(dtype), None
        encode, end = encoder(vocabulary, dtype).encode, np.array([end_id], kind).tobytes()
        for batch, texts in text_slices(batches):
            if writer is None:
                writer = SequenceWriter(folder, length, kind)
                first = batch.column("part")[0].as_py()
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encode(texts)):
                writer.add(doc_id, np.frombuffer(ids + end, kind))
        if writer is not None:
            writer.close()
            yield pa.RecordBatch.from_pydict({"part": [first], "path": [writer.name], "tokens": [writer.tokens],
                                              "documents": [writer.documents]})

    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .repartitionByRange(F.col("doc_id")).sortWithinPartitions("doc_id", F.xxhash64("text")) \
        .withColumn("part", F.spark_partition_id())
    files = written(ordered.mapInArrow(write, "part long, path string, tokens long, documents long"), "token-files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_token_files(manifest: DataFrame) -> DataFrame:
    """One row per document of the files in ``manifest``: doc_id, start, n_tokens, ids_crc32.

    ``start`` counts the ids of all documents before it; the checksum is that of
    the ids as little-endian unsigned 32-bit integers.  Files are read batch by
    batch; a document may span sequences and batches.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                yield from read_file(path, start)

    return manifest.select("path", "start").repartition(max(1, manifest.count())).mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def read_file(path: str, start: int) -> Iterator[pa.RecordBatch]:
    system, inner = file_system(path)
    with system.open_input_file(inner) as source:
        reader = pa.ipc.open_file(source)
        crc = count = 0  # of the document that goes on from the batch before
        for i in range(reader.num_record_batches):
            batch = reader.get_batch(i)
            length = batch.schema.field("input_ids").type.list_size
            ids = batch.column("input_ids").flatten().to_numpy(zero_copy_only=True)
            valid = batch.column("mask").flatten().to_numpy(zero_copy_only=False)
            ids = ids[valid].astype("<u4")
            rows = np.repeat(np.arange(len(batch)), batch.column("documents").value_lengths().to_numpy())
            documents = batch.column("documents").flatten()
            found, at = [], 0
            for doc_id, end in zip(documents.field("doc_id").to_pylist(),
                                   rows * length + documents.field("end").to_numpy()):
                crc, count = zlib.crc32(ids[at:end], crc), count + int(end) - at
                found.append((doc_id, start, count, crc))
                start, at, crc, count = start + count, int(end), 0, 0
            crc, count = zlib.crc32(ids[at:], crc), count + len(ids) - at
            columns = list(zip(*found)) or [[], [], [], []]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                             ["doc_id", "start", "n_tokens", "ids_crc32"])


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' ids as Arrow files in ``doc_id`` order and list what the files hold."""
    target = new_run_dir(spark, "token-sequences")
    return read_token_files(write_token_files(read_table(spark, folder, "documents"), default_vocabulary(), target))
