"""Pack tokenised documents into fixed-length training sequences, harmonically.

Lengths fall into reciprocal-capacity classes: class ``k`` holds pieces of
``capacity / k`` tokens, and a sequence of that class holds exactly ``k`` of
them.  Every worker fills its own sequences by counting alone, so packing needs
no shuffle and no search, at any size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blendstream.llm.common import read_table, text_slices
from blendstream.llm.tokens import default_vocabulary, encoder

CAPACITY = 1024
SEPARATOR = 0
PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                    ("token_ids", pa.binary()), ("doc_tokens", pa.int64()),
                    ("sequence_id", pa.int64()), ("offset", pa.int64())])
# Sequence numbers: the task's partition above, a counter within it below.
COUNTER_BITS = 36


def cut_lengths(tokens: int, capacity: int) -> list[int]:
    """Cut a document into full sequences and then parts of 1/2, 1/4, ... of the capacity."""
    full, rest = divmod(tokens, capacity)
    return [capacity] * full + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


class Packer:
    """Fills the sequences of one worker; holds fewer than ``capacity / length`` pieces of a length."""

    def __init__(self, capacity: int, first_sequence: int) -> None:
        self.capacity, self.next = capacity, first_sequence
        self.open: dict[int, list[tuple]] = {}

    def add(self, piece: tuple) -> list[tuple]:
        """Take a (doc_id, start, length, ids, doc_tokens) piece; give a sequence once it is full."""
        waiting = self.open.setdefault(piece[2], [])
        waiting.append(piece)
        if len(waiting) * piece[2] < self.capacity:
            return []
        self.open[piece[2]] = []
        return self._place(waiting)

    def _place(self, pieces: list[tuple]) -> list[tuple]:
        number, self.next, offset, placed = self.next, self.next + 1, 0, []
        for piece in pieces:
            placed.append((*piece, number, offset))
            offset += piece[2]
        return placed

    def close(self) -> list[tuple]:
        """Place what is left, longest first: full sequences, then ever shorter powers of two."""
        left = [p for length in sorted(self.open, reverse=True) for p in self.open[length]]
        total, placed, at = sum(p[2] for p in left), [], 0
        for size in cut_lengths(total, self.capacity):
            taken, end = 0, at
            while taken < size:
                taken, end = taken + left[end][2], end + 1
            placed += self._place(left[at:end])
            at = end
        return placed


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY,
                   separator: int = SEPARATOR) -> DataFrame:
    """One row per piece of a document, with its ids and its place in a sequence.

    Each document is its ids followed by ``separator``; a null or empty text is
    the separator alone.  Columns: doc_id, start (ids of the document before the
    piece), length, token_ids (little-endian unsigned 32-bit integers),
    doc_tokens, sequence_id and offset in the sequence.

    ``capacity`` must be a power of two.  Documents are cut at halves of the
    capacity, so every sequence is exactly full, except that each worker ends
    with at most ten shorter ones whose lengths are powers of two: nothing is
    padded.  Very long texts become many full sequences.  Repeated rows and
    null ids are packed like any other; other columns are ignored.
    """
    if capacity < 1 or capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary).encode
        packer = Packer(capacity, TaskContext.get().partitionId() << COUNTER_BITS)
        end = separator.to_bytes(4, "little")
        for batch, texts in text_slices(batches):
            rows = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encode(texts)):
                ids += end
                start, total = 0, len(ids) // 4
                for length in cut_lengths(total, capacity):
                    rows += packer.add((doc_id, start, length, ids[4 * start:4 * (start + length)], total))
                    start += length
            yield as_batch(rows)
        yield as_batch(packer.close())

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [[] for _ in PIECES]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, PIECES)], schema=PIECES)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        pack, "doc_id long, start long, length long, token_ids binary, doc_tokens long, sequence_id long, "
              "offset long")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens; ids are given by their checksum."""
    return packed_digest(read_table(spark, folder, "documents"))


def packed_digest(docs: DataFrame) -> DataFrame:
    """:func:`pack_documents` with the checksum of each piece in place of its ids."""
    return pack_documents(docs, default_vocabulary()).select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
