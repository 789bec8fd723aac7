"""Find phrases whose words occur together far more often than apart.

Counting follows the stripes pattern: every prefix, a run of words, keys a counter
of the words that follow it.  Workers count their own texts; the counters of equal
prefixes are then added word by word.  One such table gives all that is needed: a
counter's entries are the phrases one word longer, which are the parts of longer
ones in turn, and its greatest entry shows whether a longer phrase covers the prefix.

Most runs of words are too rare to matter.  They are found beforehand by counting
hashes, which takes a few bytes for each run, and do not enter the counters.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blendstream.llm.common import read_table, text_slices, written
from blendstream.operators.ordered import top_k_per_group

LEAST_COUNT = 100
LONGEST_PHRASE = 5
PHRASES_PER_LANGUAGE = 2_000
# Punctuation and line ends break a text into pieces; phrases lie within one.
BREAKS = bytes.maketrans(b".,;:!?\x0b\x0c\r", b"\n" * 9)
TOKEN = re.compile(rb"[^ \t\n]+|\n")
# The frequent phrases of a length are marked in a table of so many bits, at any size of the corpus.
FILTER_BITS = 1 << 25
# Before phrases are counted by their words, they are counted by short hashes.  Each task adds
# up so many hashes at a time, and hands them on in ranges whose totals fit in 32 MB.
HASHES_AT_ONCE = 1 << 22
RANGE_BITS = 22
HASH_BITS = 30
# The rows of numbered words are megabytes long, and readers hold a whole row group in memory.
ROWS_IN_GROUP = 16
# Any odd number with many bits set spreads the hashes of word sequences.
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
UNKNOWN = "und"
# Decimals, because the products can pass 64 bits.
SCORE = ("cast(a as decimal(17,0)) * cast(n as decimal(17,0)) * cast(1000 as decimal(4,0)) "
         "div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")


def word_hashes(words: Iterable[bytes]) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(w) for w in words], np.uint64)


def phrase_hashes(start: np.ndarray, words: np.ndarray, length: int) -> np.ndarray:
    """The hash of the ``length`` words from each place on, after ``start`` (their language)."""
    count = len(words) - length
    found = np.full(count, start)
    for i in range(length):
        found = found * MULTIPLIER + words[i:i + count]
    return found


def shortened(hashes: np.ndarray) -> np.ndarray:
    return hashes >> np.uint64(64 - HASH_BITS)


def places(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Where short hashes are marked in a table of ``bits``."""
    return (hashes % np.uint64(bits)).astype(np.int64)


def marked(marks: np.ndarray, start: np.ndarray, words: np.ndarray, length: int) -> np.ndarray:
    """Whether the ``length`` words from each place on are marked in ``marks``."""
    place = places(shortened(phrase_hashes(start, words, length)), 8 * len(marks))
    return (marks[place >> 3] >> (place & 7) & 1).astype(bool)


def packed(numbers: np.ndarray) -> bytes:
    """Numbers below 2^32 as bytes, all first bytes first, so that the zeros of small numbers compress well."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def unpacked(data: pa.Scalar) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data.as_buffer(), np.uint8).reshape(4, -1).T).view("<u4").ravel()


def numbered_words(docs: DataFrame) -> DataFrame:
    """The words of ``docs`` (lang, text) in order, as numbers: one row for each language of each few megabytes.

    ``codes`` are places in ``words``, the distinct words of the row; pieces end with a line end.
    """

    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            tokens: defaultdict[str, list[bytes]] = defaultdict(list)
            for lang, text in zip(batch.column("lang").to_pylist(), texts):
                if text:
                    tokens[lang] += TOKEN.findall(text.encode().lower().translate(BREAKS) + b"\n")
            for lang, found in tokens.items():
                numbered = pa.array(found, pa.binary()).dictionary_encode()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang]), pa.ListArray.from_arrays([0, len(numbered.dictionary)], numbered.dictionary.cast(pa.string())),
                     pa.ListArray.from_arrays([0, len(found)], numbered.indices)], ["lang", "words", "codes"])

    return docs.select("lang", "text").mapInArrow(split, "lang string, words array<string>, codes array<int>")


def frequent_marks(numbered: DataFrame, length: int, least: int, size: int, shorter: np.ndarray | None) -> np.ndarray:
    """One of ``size`` bits for each phrase of ``length`` words that occurs ``least`` times.

    Phrases are counted by hash, and others may share a hash or bit, which only costs time.
    Those with a part that ``shorter``, the marks of phrases one word shorter, lacks are left out.
    """
    marks = None if shorter is None else numbered.sparkSession.sparkContext.broadcast(shorter)

    def hashes_of(lang: str, words: pa.Array, codes: np.ndarray) -> np.ndarray:
        size = max(0, len(codes) - length)
        inside, chosen = codes != words.index("\n").as_py(), np.ones(size, bool)
        start, hashes = word_hashes([lang.encode()]), word_hashes(words.cast(pa.binary()).to_pylist())[codes]
        for i in range(length):
            chosen &= inside[i:i + size]
        if marks is not None and size:
            known = marked(marks.value, start, hashes, length - 1)
            chosen &= known[:size] & known[1:size + 1]
        return shortened(phrase_hashes(start, hashes, length)[chosen]).astype(np.uint32) if size else np.zeros(0, np.uint32)

    def ranges(held: list[np.ndarray]) -> pa.RecordBatch:
        hashes, n = np.unique(np.concatenate(held), return_counts=True)
        n = np.minimum(n, least)
        starts = np.arange(0, 1 << HASH_BITS, 1 << RANGE_BITS)
        cuts = [*np.searchsorted(hashes, starts.astype(np.uint32)), len(hashes)]
        rows = [(start >> RANGE_BITS, packed(np.diff(hashes[i:j].astype(np.int64), prepend=start)), packed(n[i:j]))
                for start, i, j in zip(starts.tolist(), cuts, cuts[1:]) if i < j]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary()))],
                                          ["range", "steps", "n"])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, waiting = [], 0
        for batch in batches:
            for lang, words, codes in zip(*(batch.column(c) for c in ("lang", "words", "codes"))):
                held.append(hashes_of(lang.as_py(), words.values, codes.values.to_numpy().astype(np.int64)))
                waiting += len(held[-1])
                if waiting >= HASHES_AT_ONCE:
                    yield ranges(held)
                    held, waiting = [], 0
        if waiting:
            yield ranges(held)

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch.column(c) for c in ("range", "steps", "n"))))
        for number, parts in groupby(rows, lambda row: row[0].as_py()):
            totals = np.zeros(1 << RANGE_BITS, np.int64)
            for _, steps, n in parts:
                totals[np.cumsum(unpacked(steps), dtype=np.int64)] += unpacked(n)
            found = np.flatnonzero(totals >= least).astype(np.uint64) + np.uint64(number << RANGE_BITS)
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(places(found, size)))], ["place"])

    found = numbered.mapInArrow(count, "range int, steps binary, n binary").repartition("range").sortWithinPartitions("range") \
        .mapInArrow(add_up, "place long")
    # A block of 32 bits is one number, so at most a million of them reach the driver.
    blocks = found.groupBy(F.shiftright("place", 5).alias("block")) \
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(place & 31 as int))")).alias("bits")).toArrow()
    bits = np.zeros(size // 32, np.uint32)
    bits[blocks.column("block").to_numpy()] = blocks.column("bits").to_numpy()
    return bits.view(np.uint8)


def count_followers(numbered: DataFrame, length: int, frequent: np.ndarray | None = None) -> DataFrame:
    """How often each word follows each prefix of ``length`` words: lang, prefix, next and n.

    With ``frequent``, the marks of phrases one word longer than the prefix, only those are counted.
    """
    marks = None if frequent is None else numbered.sparkSession.sparkContext.broadcast(frequent)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, words, codes in zip(*(batch.column(c) for c in ("lang", "words", "codes"))):
                yield stripes_of(lang.as_py(), words.values, codes.values.to_numpy().astype(np.int64))

    def stripes_of(lang: str, words: pa.Array, codes: np.ndarray) -> pa.RecordBatch:
        inside = codes != words.index("\n").as_py()
        # The last code is a line end, so every other place has a next one.
        size = max(0, len(codes) - length)
        chosen = np.ones(size, bool)
        for i in range(length + 1):
            chosen &= inside[i:i + size]
        if marks is not None and size > 1:
            start, hashes = word_hashes([lang.encode()]), word_hashes(words.cast(pa.binary()).to_pylist())[codes]
            chosen[:-1] &= marked(marks.value, start, hashes, length + 1)
        at = np.flatnonzero(chosen)
        keys = {f"w{i}": codes[at + i] for i in range(length)} or {"w0": np.zeros(len(at), np.int64)}
        rows = pa.table({**keys, "next": codes[at + length]})
        rows = rows.group_by([*keys, "next"], use_threads=False).aggregate([([], "count_all")])
        stripes = rows.group_by(list(keys), use_threads=False).aggregate([("next", "list"), ("count_all", "list")])
        prefix = [words.take(stripes.column(f"w{i}").combine_chunks()) for i in range(length)]
        following, counts = (stripes.column(c).combine_chunks() for c in ("next_list", "count_all_list"))
        return pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(stripes), pa.string()),
             pc.binary_join_element_wise(*prefix, " ") if prefix else pa.array([""] * len(stripes), pa.string()),
             pa.ListArray.from_arrays(following.offsets, words.take(following.flatten())), counts], ["lang", "prefix", "next", "n"])

    stripes = numbered.mapInArrow(count, "lang string, prefix string, next array<string>, n array<long>")
    return stripes.select("lang", "prefix", F.explode(F.arrays_zip("next", "n")).alias("e")) \
        .groupBy("lang", "prefix", F.col("e.next").alias("next")).agg(F.sum("e.n").alias("n"))


def phrase_stripes(docs: DataFrame, least: int, filter_bits: int) -> DataFrame:
    """The counters of all prefixes of up to four words: lang, prefix, length, next, n.

    Those of the empty prefix, single words, are complete.  The others hold all phrases that
    occur ``least`` times, and perhaps some that do not.
    """
    numbered = written(numbered_words(docs), "numbered-words", {"parquet.block.row.count.limit": ROWS_IN_GROUP})
    found, marks = [count_followers(numbered, 0)], frequent_marks(numbered, 1, least, filter_bits, None)
    for length in range(1, LONGEST_PHRASE):
        marks = frequent_marks(numbered, length + 1, least, filter_bits, marks)
        found.append(count_followers(numbered, length, marks))
    found = [written(stripes, "phrase-counts").withColumn("length", F.lit(length)) for length, stripes in enumerate(found)]
    return reduce(DataFrame.unionAll, found)


def collocations(docs: DataFrame, least: int = LEAST_COUNT, count: int = PHRASES_PER_LANGUAGE,
                 filter_bits: int = FILTER_BITS) -> DataFrame:
    """The ``count`` best phrases of two to five words per language that occur at least ``least`` times.

    Columns: lang, rank, phrase, a (its count), l and r (the counts of its two parts),
    n (all words of the language) and score, ``floor(1000 * a * n / (l * r))``, for the cut
    that scores lowest.  A phrase that a longer one contains every time is left out.

    A-Z are lower-cased.  Null languages count as ``und``, null and empty texts have no
    words, repeated rows count each time, and other columns are ignored.  ``filter_bits`` (a
    multiple of 32) bounds what is sent to every task; it never changes the result.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN)).alias("lang"), F.col("text").cast("string"))
    stripes = phrase_stripes(texts, least, filter_bits)
    frequent = written(stripes.where(F.col("n") >= least).select(
        "lang", F.when(F.col("length") > 0, F.concat_ws(" ", "prefix", "next")).otherwise(F.col("next")).alias("phrase"),
        F.col("n").alias("a"), (F.col("length") + 1).alias("size")), "frequent-phrases")
    candidates = frequent.where(F.col("size") > 1)

    # The longest parts of a phrase lack its first or its last word.
    parts = F.array(F.expr("substr(phrase, instr(phrase, ' ') + 1)"), F.expr("substring_index(phrase, ' ', size - 1)"))
    covered = candidates.where(F.col("size") > 2).select("lang", F.explode(parts).alias("phrase"), "a") \
        .groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    left = candidates.join(covered, ["lang", "phrase"], "left").where(F.coalesce(F.col("longer") < F.col("a"), F.lit(True))).drop("longer")

    cuts = left.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))) \
        .withColumn("first", F.expr("substring_index(phrase, ' ', k)")) \
        .withColumn("rest", F.expr("substring_index(phrase, ' ', k - size)"))
    # One row per language.
    words = stripes.where(F.col("length") == 0).groupBy("lang").agg(F.sum("n").alias("n"))
    scored = cuts.join(frequent.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l")), ["lang", "first"]) \
        .join(frequent.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r")), ["lang", "rest"]) \
        .join(words, "lang") \
        .withColumn("score", F.expr(SCORE))
    lowest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    rows = lowest.select("lang", "phrase", "a", F.col("cut.l").alias("l"), F.col("cut.r").alias("r"), "n", F.col("cut.score").alias("score"))
    return top_k_per_group(rows, ["lang"], [F.desc("score"), F.desc("a"), F.col("phrase")], count, ["phrase"]).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 best phrases of each language of all documents."""
    return collocations(read_table(spark, folder, "documents"))
