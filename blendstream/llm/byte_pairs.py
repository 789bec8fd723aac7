"""Encode texts to byte-pair tokens with a rank file, and decode token ids to bytes.

Ids are given by the ``tiktoken`` library.  Long texts are first cut at places
where the split pattern always starts a new match, so that no call has to hold or
search a very long one.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blendstream.llm.common import read_table, text_slices

# The split pattern that belongs to the rank files: each match is encoded by itself.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space as the split pattern understands it; Python's own class has four more characters.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# No match goes on from another character into white space.
BOUNDARY = re.compile(f"(?<=[^{SPACE}])(?=[{SPACE}])")
# Characters after which a text is cut at the next boundary.
LONG_TEXT = 100_000
# The library fails on runs of white space that are much longer.
LONG_GAP = re.compile(f"[{SPACE}]{{10000,}}")


def default_ranks() -> str:
    """The byte-level rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@lru_cache(maxsize=2)
def encoding(ranks_file: str) -> tiktoken.Encoding:
    """The encoding of a rank file, without special tokens; one per worker process."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(ranks_file), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def sections(text: str) -> Iterator[tuple[str, bool]]:
    """Cut a text into parts that can be encoded one by one; true marks a part that is a single match."""
    at = 0
    for gap in LONG_GAP.finditer(text):
        yield from ((part, False) for part in cut(text[at:gap.start()]))
        # The last white space before other characters is matched apart from the rest.
        at = gap.end() - (gap.end() < len(text))
        yield text[gap.start():at], True
    yield from ((part, False) for part in cut(text[at:]))


def cut(text: str) -> Iterator[str]:
    """Cut at the first boundary after every ``LONG_TEXT`` characters."""
    start = 0
    while boundary := BOUNDARY.search(text, start + LONG_TEXT):
        yield text[start:boundary.start()]
        start = boundary.start()
    yield text[start:]


def encode(coder: tiktoken.Encoding, text: str) -> np.ndarray:
    """The ids of a whole text."""
    if len(text) <= LONG_TEXT and not LONG_GAP.search(text):
        return coder.encode_to_numpy(text)
    return np.concatenate([np.array(coder._encode_single_piece(part), np.uint32) if single else coder.encode_to_numpy(part)
                           for part, single in sections(text) if part])


def encode_texts(docs: DataFrame, ranks_file: str) -> DataFrame:
    """The ids of every whole text: doc_id and token_ids (little-endian unsigned 32-bit integers).

    A null or empty text has no ids.  Special-token strings inside a text are
    ordinary text.  Very long texts give the same ids as one call would.  Repeated rows
    and null ids are kept; other columns are ignored.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoding(ranks_file)
        for batch, texts in text_slices(batches):
            ids = [encode(coder, text).astype("<u4").tobytes() if text else b"" for text in texts]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "token_ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, token_ids binary")


def decode_texts(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """``encoded`` (doc_id, token_ids) with ``decoded``, the raw bytes of its ids.

    Bytes are not checked to be UTF-8, so a sequence that was cut inside a
    character decodes too.  Null ids decode to nothing; an id that the ranks lack is an error.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoding(ranks_file)
        for batch, ids in text_slices(batches, "token_ids"):
            decoded = [coder.decode_bytes(np.frombuffer(i or b"", "<u4").tolist()) for i in ids]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())], ["doc_id", "token_ids", "decoded"])

    return encoded.select("doc_id", "token_ids").mapInArrow(run, "doc_id long, token_ids binary, decoded binary")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode all documents; ids and bytes are given by their checksums."""
    ranks = default_ranks()
    return decode_texts(encode_texts(read_table(spark, folder, "documents"), ranks), ranks).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
