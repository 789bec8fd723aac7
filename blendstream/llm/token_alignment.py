"""Align the tokens of two tokenizers over the same texts.

Both cut the same bytes.  Tokens that overlap belong together, and a group ends
where tokens of both end.  Groups are found by pointer jumping: every token points
to the overlapping token that reaches farthest to the right, and following
pointers twice as far in each round leads all tokens of a group to its last one.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blendstream.llm.common import read_table, text_slices, written
from blendstream.llm.tokens import ADJACENT_SPACES, LONE_SPACE, Encoder, default_vocabulary

# Linked pairs of ids with at least this share of all (document, pair) rows, so at most a
# million, are looked up in every task; the others get their counts by a join.
COMMON_SHARE = 1e-6
PAIR_BITS = 32
# Distinct words that a worker remembers for each tokenizer.
REMEMBERED = 300_000


def default_pieces() -> str:
    """The sentence-piece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def byte_values() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable characters stand for themselves, the other bytes for characters from U+0100 on.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class ByteLevelSide:
    """Ids and token bytes of a byte-level ``tokenizers`` vocabulary."""

    def __init__(self, vocabulary: str) -> None:
        from tokenizers import Tokenizer
        tokenizer, values = Tokenizer.from_file(vocabulary), byte_values()
        names = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
        self.bytes = pa.array([bytes(values[c] for c in name) for name in names], pa.large_binary())
        self.encoder = Encoder(vocabulary, remembered=REMEMBERED)

    def encode(self, texts: list[str]) -> list[bytes]:
        return self.encoder.encode([" " + text if text else "" for text in texts])


class KnownWords(dict):
    """The ids of words that follow a space; a word is encoded when first asked for.

    The empty word is a space at the end of a text: a token of its own, which the
    model leaves out when it encodes an empty text.
    """

    def __init__(self, model) -> None:
        self.model = model

    def __missing__(self, word: str) -> bytes:
        found = self.model.encode(word) if word else [self.model.piece_to_id("▁")]
        ids = self[word] = np.array(found, "<u4").tobytes()
        return ids


class PieceSide:
    """Ids and token bytes of a ``sentencepiece`` model, which puts a space before a text itself."""

    def __init__(self, model: str) -> None:
        from sentencepiece import SentencePieceProcessor
        self.model = SentencePieceProcessor(model_file=model)
        names = [self.model.id_to_piece(i) for i in range(self.model.vocab_size())]
        self.bytes = pa.array([bytes([int(name[3:5], 16)]) if self.model.is_byte(i) else name.replace("▁", " ").encode()
                               for i, name in enumerate(names)], pa.large_binary())
        self.known = KnownWords(self.model)

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        return [self._encode(text) if text else b"" for text in texts]

    def _encode(self, text: str) -> bytes:
        # A lone space between other characters starts a token here too.  The model puts the first one there itself.
        if text[0].isspace() or ADJACENT_SPACES.search(text):
            first, *rest = LONE_SPACE.split(" " + text)
            return (self.known[first[1:]] if first else b"") + b"".join(map(self.known.__getitem__, rest))
        return b"".join(map(self.known.__getitem__, text.split(" ")))


@lru_cache(maxsize=1)
def sides(vocabulary: str, model: str) -> tuple[ByteLevelSide, PieceSide]:
    """Both tokenizers, once per worker process."""
    return ByteLevelSide(vocabulary), PieceSide(model)


@dataclass
class Tokens:
    """The tokens of several texts in turn: ids, the place after each token's last byte, and tokens per text."""

    ids: np.ndarray
    ends: np.ndarray
    counts: np.ndarray


def joined_bytes(table: pa.Array, ids: np.ndarray) -> tuple[memoryview, np.ndarray]:
    """The bytes of ``table``'s entries ``ids`` after each other, and the place where each starts and the last ends."""
    taken = table.take(pa.array(ids))
    _, offsets, data = taken.buffers()
    return memoryview(data or b"").cast("B"), np.frombuffer(offsets, np.int64)[:len(ids) + 1] if len(ids) else np.zeros(1, np.int64)


def tokens_of(side: ByteLevelSide | PieceSide, texts: list[str], sources: list[bytes]) -> tuple[list[bytes], np.ndarray]:
    """Each text's encoded ids, and whether its tokens' bytes are exactly the text's."""
    encoded = side.encode(texts)
    data, offsets = joined_bytes(side.bytes, np.frombuffer(b"".join(encoded), "<u4"))
    at = offsets[np.cumsum([0] + [len(e) // 4 for e in encoded])]
    return encoded, np.array([data[s:e] == source for s, e, source in zip(at[:-1], at[1:], sources)], bool)


def laid_out(side: ByteLevelSide | PieceSide, encoded: list[bytes]) -> Tokens:
    ids = np.frombuffer(b"".join(encoded), "<u4").astype(np.int64)
    return Tokens(ids, joined_bytes(side.bytes, ids)[1][1:], np.array([len(e) // 4 for e in encoded], np.int64))


def ends_before(ends: np.ndarray, places: np.ndarray) -> np.ndarray:
    """How many of ``ends`` lie before each of ``places``, none of which lies after the last end."""
    marks = np.zeros(ends[-1] + 2 if len(ends) else 1, np.int32)
    marks[ends + 1] = 1
    return np.cumsum(marks)[places]


def last_tokens(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For every token, those of ``a`` before those of ``b``, the number of its group's last token of ``b``.

    ``a`` and ``b`` hold the ends of tokens that cut the same bytes.
    """
    over_a, over_b = ends_before(b, a), ends_before(a, b)
    itself = np.arange(len(b)) + len(a)
    # Where both end together nothing reaches farther, and the token of b points to itself.
    farthest = np.concatenate([over_a + len(a), np.where(a[over_b] == b, itself, over_b)])
    while True:
        farther = farthest[farthest]
        if np.array_equal(farther, farthest):
            return farthest - len(a)
        farthest = farther


@lru_cache(maxsize=1)
def written_numbers(count: int) -> pa.Array:
    """The numbers below ``count`` as text, three times over: followed by a comma, a bar and a semicolon."""
    return pa.array([b"%d%s" % (i, mark) for mark in (b",", b"|", b";") for i in range(count)], pa.large_binary())


def written_groups(a: Tokens, b: Tokens, last: np.ndarray, count: int) -> list[str]:
    """The groups of each text as ``a1,a2|b1;a3|b2,b3``: ids of one side, then those of the other."""
    closing = last[len(a.ids):] == np.arange(len(b.ids))
    of_b = np.cumsum(closing) - closing
    of_a = of_b[last[:len(a.ids)]]
    # A group's tokens of a come after all groups before it, and those of b after them.
    b_before = np.concatenate([[0], np.flatnonzero(closing) + 1])[of_a]
    a_before = np.cumsum(np.bincount(of_a, minlength=1))[of_b]
    entries = np.empty(len(last), np.int64)
    entries[np.arange(len(of_a)) + b_before] = a.ids + count * np.append(of_a[1:] != of_a[:-1], True)[:len(of_a)]
    entries[np.arange(len(of_b)) + a_before] = b.ids + 2 * count * closing
    data, offsets = joined_bytes(written_numbers(count), entries)
    at = offsets[np.concatenate([[0], np.cumsum(a.counts + b.counts)])]
    return [str(data[s:max(s, e - 1)], "ascii") for s, e in zip(at[:-1], at[1:])]


def linked_pairs(a: Tokens, b: Tokens, texts: int, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Links per text, distinct linked id pairs per text, the pairs, and how often each is linked in its text."""
    ends = np.sort(np.concatenate([a.ends, b.ends]), kind="stable")
    ends = ends[np.append(ends[1:] != ends[:-1], True)[:len(ends)]]
    in_a = ends_before(a.ends, ends)
    pair = a.ids[in_a] * width + b.ids[ends_before(b.ends, ends)]
    text = np.repeat(np.arange(texts), a.counts)[in_a]
    span = int(pair.max()) + 1 if len(pair) else 1
    found, uses = np.unique(text * span + pair, return_counts=True)
    text_of, pair = found // span, found % span
    return (np.bincount(text, minlength=texts), np.bincount(text_of, minlength=texts),
            pair // width << PAIR_BITS | pair % width, uses)


ALIGNED = "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, uses array<int>"


def aligned_tokens(docs: DataFrame, vocabulary: str, model: str) -> DataFrame:
    """The token groups and links of every whole text.

    One tokenizer (a) reads a space and the text, the other (b) the text, before
    which it puts a space itself.  Special-token strings inside texts are plain text.
    Columns: row (a number of its own), doc_id, n_a, n_b, n_groups, n_links (pairs of
    overlapping tokens), groups (as ``a1,a2|b1;a3|b2,b3``), pairs (distinct linked
    ids, a's in the upper 32 bits) and uses (how often each is linked).

    Null and empty texts, and those whose tokens' bytes differ from the text's,
    have no tokens.  Repeated rows and null ids are kept; other columns are ignored.
    A very long text is aligned whole, in memory proportional to its length.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = sides(vocabulary, model)
        most = max(len(side.bytes) for side in both)
        row = TaskContext.get().partitionId() << 40
        for batch, texts in text_slices(batches):
            texts = [text or "" for text in texts]
            sources = [(" " + text).encode() if text else b"" for text in texts]
            (first, same), (second, alike) = (tokens_of(side, texts, sources) for side in both)
            exact = same & alike
            a, b = (laid_out(side, [e if ok else b"" for e, ok in zip(encoded, exact)])
                    for side, encoded in zip(both, (first, second)))
            last = last_tokens(a.ends, b.ends)
            links, distinct, pairs, uses = linked_pairs(a, b, len(texts), most)
            of_text = np.repeat(np.arange(len(texts)), b.counts)
            closing = last[len(a.ids):] == np.arange(len(b.ids))
            offsets = pa.array(np.concatenate([[0], np.cumsum(distinct)]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(row, row + len(texts))), batch.column("doc_id"), pa.array(a.counts), pa.array(b.counts),
                 pa.array(np.bincount(of_text[closing], minlength=len(texts))), pa.array(links),
                 pa.array(written_groups(a, b, last, most), pa.string()),
                 pa.ListArray.from_arrays(offsets, pa.array(pairs)), pa.ListArray.from_arrays(offsets, pa.array(uses, pa.int32()))],
                ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "uses"])
            row += len(texts)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, ALIGNED)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """In how many texts each pair of ids is linked (n), and whether no pair with the same a has more (best)."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n"))
    counts = written(counts, "linked-pairs").withColumn("a", F.shiftright("pair", PAIR_BITS))
    # At most one row per id of the vocabulary.
    most = counts.groupBy("a").agg(F.max("n").alias("most"))
    return counts.join(F.broadcast(most), "a").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """``aligned`` with n_best and count_sum in place of its pairs.

    A link's count is the number of texts in which its two ids are linked.
    ``count_sum`` adds the counts of a text's links; ``n_best`` counts the links whose
    count is the highest of all pairs with the same a, ties included.
    """
    aligned = written(aligned, "aligned-tokens")
    counts = pair_counts(aligned)
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    common = counts.where(F.col("n") >= max(1.0, total * COMMON_SHARE)).orderBy("pair").toArrow()
    shared = aligned.sparkSession.sparkContext.broadcast([common.column(c).to_numpy() for c in ("pair", "n", "best")])
    kept = [c for c in aligned.columns if c not in ("pairs", "uses")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n, best = shared.value
        known, n, best = np.append(known, -1), np.append(n, 0), np.append(best, False)
        for batch in batches:
            pairs, uses = (batch.column(c).flatten().to_numpy() for c in ("pairs", "uses"))
            place = np.searchsorted(known[:-1], pairs)
            found = known[place] == pairs
            ends = np.concatenate([[0], np.cumsum(batch.column("pairs").value_lengths().to_numpy())])
            summed = [np.diff(np.concatenate([[0], np.cumsum(np.where(found, uses * x[place], 0))])[ends]) for x in (n, best)]
            rare = pa.array(np.concatenate([[0], np.cumsum(~found)])[ends], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), *map(pa.array, summed), pa.ListArray.from_arrays(rare, pa.array(pairs[~found])),
                 pa.ListArray.from_arrays(rare, pa.array(uses[~found]))],
                [*kept, "common_sum", "common_best", "rare", "rare_uses"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in aligned.schema if f.name in kept)
    scored = written(aligned.mapInArrow(
        run, f"{schema}, common_sum long, common_best long, rare array<long>, rare_uses array<int>"), "linked-texts")
    rest = scored.select("row", F.explode(F.arrays_zip("rare", "rare_uses")).alias("link")) \
        .select("row", F.col("link.rare").alias("pair"), F.col("link.rare_uses").alias("uses")).join(counts, "pair") \
        .groupBy("row").agg(F.sum(F.col("uses") * F.col("n")).alias("more"), F.sum(F.when(F.col("best"), F.col("uses"))).alias("more_best"))
    return scored.join(rest, "row", "left").select(
        *kept, (F.col("common_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("common_sum") + F.coalesce("more", F.lit(0))).alias("count_sum"))


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Align the byte-level and sentence-piece tokens of all documents; groups are given by their checksum."""
    aligned = aligned_tokens(read_table(spark, folder, "documents"), default_vocabulary(), default_pieces())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return with_link_counts(aligned.withColumn("groups_sha256", digest).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
