"""Score texts with a probabilistic suffix tree of words, beside a plain word-frequency model.

The tree predicts a text word by word, and at last its end.  Its states are contexts
of varying length, the words before: one is kept if it is common enough and if what
follows it diverges from what follows its own longest kept suffix.  The longest kept
suffix of the text before a word predicts it, smoothed with what shorter ones predict.

The logarithm of such a prediction is a sum over the word sequences that end at the
word: each either corrects the prediction of a shorter one or adds nothing.  So the
tree is a table of sequences and gains, of any size.  A text's score is the sum of the
gains of its sequences.  The most common ones, whose number has a fixed bound, are looked
up where the texts are read.  For the others, texts and tree are brought together by
ranges of keys, many texts in a row.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blendstream.llm.common import id_hash, read_table, text_slices, words, written

# Words of the longest contexts.
LONGEST_CONTEXT = 3
# Occurrences that a kept context has at least, whatever the size of the corpus: more text gives a larger tree.
LEAST_COUNT = 50
# Words seen less often after a context are predicted by its suffix.
LEAST_FOLLOWED = 5
# Nats by which a kept context's predictions differ from its suffix's, at least.
LEAST_DIVERGENCE = 0.01
# Observations that the suffix's prediction is worth in a context's own.
PRIOR = 5.0
# So many of the most common sequences, at any size of the corpus, are looked up in every task.
LOOKED_UP = 2_000_000
# Sequences are marked in a table of so many bits, at any size of the corpus.
MARK_BITS = 1 << 26
# Rare sequences are looked up in groups that stand for about so many tokens of training text each.
TOKENS_PER_GROUP = 1 << 20
# White space is never part of a word, so it can stand for a text's start and end.
START, END = (np.uint64(xxhash.xxh3_64_intdigest(mark)) for mark in (b" ", b"\n"))
START_KEY = int(START.astype(np.int64))


def token_stream(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every text's start, words and end, hashed: the tokens, the text each is from, and how many precede it there."""
    found = [words(t) for t in texts]
    sizes = np.array([len(t) + 2 for t in found], np.int64)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    stream, inside = np.empty(int(sizes.sum()), np.uint64), np.ones(int(sizes.sum()), bool)
    inside[starts] = inside[ends - 1] = False
    stream[starts], stream[ends - 1] = START, END
    stream[inside] = np.fromiter(map(xxhash.xxh3_64_intdigest, chain.from_iterable(found)), np.uint64, int(inside.sum()))
    return stream, np.repeat(np.arange(len(texts)), sizes), np.arange(len(stream)) - np.repeat(starts, sizes)


def extended(context: np.ndarray, following: np.ndarray) -> np.ndarray:
    """The key of a word sequence and one more word; the empty sequence has key 0, a word its hash."""
    return (context << np.uint64(21) | context >> np.uint64(43)) ^ following


def extended_key(context: Column, following: Column) -> Column:
    """``extended`` for columns."""
    return F.shiftleft(context, 21).bitwiseOR(F.shiftrightunsigned(context, 43)).bitwiseXOR(following)


def sequence_keys(stream: np.ndarray, length: int) -> np.ndarray:
    """The key of the ``length`` tokens that end at each token; the first few lack some."""
    keys = stream
    for _ in range(length - 1):
        keys = extended(np.concatenate([[START], keys[:-1]]), stream)
    return keys


def marks_of(keys: DataFrame) -> np.ndarray:
    """Two bits of a block for each ``key``; other keys may share both, which only costs time."""
    place = F.col("key").bitwiseAND(MARK_BITS - 1)
    # A block of 64 bits is one number, so at most a million of them reach the driver.
    blocks = keys.groupBy(F.shiftright(place, 6).alias("block")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(key & 63 as int)) | shiftleft(1L, cast(shiftright(key, 26) & 63 as int))")).alias("bits")).toArrow()
    marks = np.zeros(MARK_BITS // 64, np.int64)
    marks[blocks.column("block").to_numpy()] = blocks.column("bits").to_numpy()
    return marks.view(np.uint64)


def marked(marks: np.ndarray, keys: np.ndarray) -> np.ndarray:
    block = marks[(keys & np.uint64(MARK_BITS - 1)) >> np.uint64(6)]
    return (block >> (keys & np.uint64(63)) & block >> (keys >> np.uint64(26) & np.uint64(63)) & np.uint64(1)).astype(bool)


def follower_counts(docs: DataFrame, length: int, contexts: DataFrame | None = None, endings: DataFrame | None = None) -> DataFrame:
    """How often each token (``next``) follows each ``context`` of ``length`` tokens in ``docs``.

    Only given ``contexts`` are counted, and only where the sequence without its first
    token is one of ``endings``; some others may come along.
    """
    shared = docs.sparkSession.sparkContext.broadcast((marks_of(contexts), marks_of(endings))) if length else None

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_slices(batches):
            stream, _, before = token_stream(texts)
            context = np.zeros(len(stream), np.uint64)
            if length:
                shorter = sequence_keys(stream, length)
                context[1:] = shorter[:-1]
                chosen = (before >= length) & marked(shared.value[0], context) & marked(shared.value[1], shorter)
                context, stream = context[chosen], stream[chosen]
            keys = extended(context, stream)
            order = np.argsort(keys)
            starts = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
            first, times = order[starts], np.diff(starts, append=len(keys))
            yield pa.RecordBatch.from_arrays(
                [pa.array(context[first].view(np.int64)), pa.array(stream[first].view(np.int64)), pa.array(times)], ["context", "next", "n"])

    return docs.select("text").mapInArrow(count, "context long, next long, n long").groupBy("context", "next").agg(F.sum("n").alias("n"))


def suffix_tree(training: DataFrame) -> tuple[DataFrame, int, int]:
    """The tree learned from ``training``, its number of tokens and of distinct ones.

    The tree has a row per sequence: ``key``, ``n`` (occurrences), ``uses`` (those of a
    single token that is predicted, else 0) and ``gain``, what each occurrence adds
    to the log10 probability that token frequencies give a text.
    """
    tokens = written(follower_counts(training, 0), "token-counts")
    totals = tokens.where(F.col("next") != START_KEY).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("v")).first()
    total, distinct = totals["n"], totals["v"]
    # Sequences of one length, with the key they have without their first token, and the chance of their last token.
    level = tokens.select(F.col("next").alias("key"), "n", F.lit(0).cast("long").alias("suffix"),
                          ((F.col("n") + 1) / F.lit(total + distinct + 1.0)).alias("chance"))
    found = [level.select("key", "n", F.when(F.col("key") != START_KEY, F.col("n")).otherwise(0).alias("uses"), F.lit(0.0).alias("gain"))]
    for length in range(1, LONGEST_CONTEXT + 1):
        contexts = level.where(F.col("n") >= LEAST_COUNT)
        counts = follower_counts(training, length, contexts, level.where(F.col("n") >= LEAST_FOLLOWED)).where(F.col("n") >= LEAST_FOLLOWED)
        followers = written(
            counts.join(contexts.select(F.col("key").alias("context"), F.col("n").alias("times"), F.col("suffix").alias("shorter")), "context")
            .withColumn("suffix", extended_key(F.col("shorter"), F.col("next")))
            .join(level.select(F.col("key").alias("suffix"), F.col("chance").alias("expected")), "suffix")
            .select("context", extended_key(F.col("context"), F.col("next")).alias("key"), "n", "times", "suffix", "expected"), "followers")
        # The share of the suffix's prediction, which also covers the words that seldom follow.
        rest = followers.groupBy("context").agg(((F.max("times") - F.sum("n") + PRIOR) / (F.max("times") + PRIOR)).alias("rest"))
        own = written(followers.join(rest, "context").withColumn(
            "own", F.col("n") / (F.col("times") + PRIOR) + F.col("rest") * F.col("expected")), "predictions")
        divergence = F.sum(F.col("own") * F.log(F.col("own") / F.col("expected"))) \
            + F.greatest(1 - F.sum("own"), F.lit(0.0)) * F.log(F.max("rest"))
        kept = written(own.groupBy("context").agg(divergence.alias("divergence"), F.max("times").alias("n"), F.max("rest").alias("rest"))
                       .where(F.col("divergence") >= LEAST_DIVERGENCE), "contexts")
        judged = own.join(kept.select("context", F.lit(True).alias("kept")), "context", "left")
        level = written(judged.select("key", "n", "suffix", F.when(F.col("kept"), F.col("own")).otherwise(F.col("expected")).alias("chance"),
                                      F.when(F.col("kept"), F.log10(F.col("own") / F.col("rest") / F.col("expected"))).alias("gain")), "sequences")
        found += [level.where("gain is not null").select("key", "n", F.lit(0).alias("uses"), "gain"),
                  kept.select(F.col("context").alias("key"), "n", F.lit(0).alias("uses"), F.log10("rest").alias("gain"))]
    tree = reduce(DataFrame.unionAll, found).groupBy("key").agg(
        F.max("n").alias("n"), F.sum("uses").alias("uses"), F.sum("gain").alias("gain"))
    return written(tree, "suffix-tree"), total, distinct


def split_by_count(tree: DataFrame, count: int) -> tuple[DataFrame, DataFrame]:
    """The most common sequences of ``tree``, all that occur at least so often that they are ``count`` or fewer, and the rest."""
    size = F.floor(F.log2("n") * 8)
    # A few hundred sizes, whatever the corpus.
    sizes = tree.groupBy(size.alias("size")).agg(F.count(F.lit(1)).alias("sequences")).orderBy(F.desc("size")).collect()
    taken = np.cumsum([r["sequences"] for r in sizes]) <= count
    least = min((r["size"] for r, fits in zip(sizes, taken) if fits), default=1 << 20)
    return tree.where(size >= least), tree.where(size < least)


def found_in(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``keys`` are among ``sorted_keys``, and their places there.  Keys in order are found fastest."""
    place = np.searchsorted(sorted_keys, keys)
    here = np.zeros(len(keys), bool)
    inside = place < len(sorted_keys)
    here[inside] = sorted_keys[place[inside]] == keys[inside]
    return here, place[here]


def steps(numbers: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Lists of ascending numbers, cut at ``cuts``, as differences: these are small and compress well."""
    found = np.diff(numbers, prepend=0)
    starts = cuts[:-1][np.diff(cuts) > 0]
    found[starts] = numbers[starts]
    return found


def stepped(lists: pa.ChunkedArray) -> np.ndarray:
    """The numbers of all lists of ``steps``."""
    lists = lists.combine_chunks()
    sizes = lists.value_lengths().to_numpy()
    sums = np.concatenate([[0], np.cumsum(lists.flatten().to_numpy())])
    return sums[1:] - np.repeat(sums[np.cumsum(sizes) - sizes], sizes)


def rare_sums(texts: DataFrame, tree: DataFrame, groups: int) -> DataFrame:
    """What the keys in ``rare`` add to each ``row`` of ``texts``, as ``tree`` has it: more_known, more_plain and more_gain.

    A text has hundreds of such keys.  They travel as arrays, each with those that many
    texts have in one of ``groups`` groups of keys, and what they add returns the same way.
    """

    def by_group(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rare, rows = batch.column("rare"), batch.column("row").to_numpy()
            keys, owners = rare.flatten().to_numpy(), np.repeat(rows, rare.value_lengths().to_numpy())
            group = keys % groups
            order = np.argsort(group, kind="stable")
            cuts = np.searchsorted(group[order], np.arange(groups + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(groups)), pa.array(np.repeat(rows[:1], groups)), pa.ListArray.from_arrays(cuts, pa.array(keys[order])),
                 pa.ListArray.from_arrays(cuts, pa.array(steps(owners[order], cuts)))], ["group", "batch", "keys", "rows"])

    def look_up(asked: pa.Table, part: pa.Table) -> pa.Table:
        part = part.sort_by("key")
        known, uses, gains = (part.column(c).to_numpy() for c in ("key", "uses", "gain"))
        lists = asked.column("keys").combine_chunks()
        keys, rows = lists.flatten().to_numpy(), stepped(asked.column("rows"))
        here, place = found_in(known, keys)
        cuts = np.concatenate([[0], np.cumsum(here)])[np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])].astype(np.int32)
        return pa.table([asked.column("batch"), *(pa.ListArray.from_arrays(cuts, pa.array(c)) for c in (steps(rows[here], cuts), uses[place], gains[place]))],
                        ["batch", "rows", "uses", "gains"])

    def add_up(found: pa.Table) -> pa.Table:
        uses, gains = (found.column(c).combine_chunks().flatten().to_numpy() for c in ("uses", "gains"))
        row, of = np.unique(stepped(found.column("rows")), return_inverse=True)
        return pa.table([pa.array(row), *(pa.array(np.bincount(of, w, len(row)).astype(float)) for w in (uses > 0, np.log10(uses + 1.0), gains))],
                        ["row", "more_known", "more_plain", "more_gain"])

    asked = texts.where(F.size("rare") > 0).select("row", "rare").mapInArrow(
        by_group, "group long, batch long, keys array<long>, rows array<long>").where(F.size("keys") > 0)
    return asked.groupBy("group").cogroup(tree.select(F.pmod("key", F.lit(groups)).alias("group"), "key", "uses", "gain").groupBy("group")) \
        .applyInArrow(look_up, "batch long, rows array<long>, uses array<long>, gains array<double>") \
        .groupBy("batch").applyInArrow(add_up, "row long, more_known double, more_plain double, more_gain double")


def score_documents(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score every row of ``docs`` with models learned from ``training``.

    Returns doc_id, n_tokens (words and one end), n_known (tokens that occur in
    training), train_tokens, base_score (word frequencies, plus one) and score (the
    suffix tree), both as log10 probabilities of the whole text.  All words that
    training lacks count as one, unknown word.

    A null or wordless text is the end alone.  Repeated rows and null ids are
    scored like any other.  Without training texts every text has probability one.
    Other columns are ignored.
    """
    tree, total, distinct = suffix_tree(training)
    often, seldom = split_by_count(tree, LOOKED_UP)
    common = often.orderBy("key").toArrow()
    shared = docs.sparkSession.sparkContext.broadcast(
        (marks_of(tree.where("uses = 0")), *(common.column(c).to_numpy() for c in ("key", "uses", "gain"))))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks, known, uses, gains = shared.value
        plain = np.log10(uses + 1.0)
        row = TaskContext.get().partitionId() << 40
        for batch, texts in text_slices(batches):
            count = len(texts)
            stream, text, before = token_stream(texts)
            keys, owners = [], []
            for length in range(1, LONGEST_CONTEXT + 2):
                ending = sequence_keys(stream, length)
                # Nearly all words occur in training, but few longer sequences are in the tree.
                chosen = before >= length - 1
                if length > 1:
                    chosen &= marked(marks, ending)
                keys.append(ending[chosen].view(np.int64))
                owners.append(text[chosen])
            key, owner = np.concatenate(keys), np.concatenate(owners)
            order = np.argsort(key)
            key, owner = key[order], owner[order]
            here, at = found_in(known, key)
            of = owner[here]
            # The other sequences, text by text.
            order = np.argsort(owner[~here], kind="stable")
            rare = np.concatenate([[0], np.cumsum(np.bincount(owner[~here], minlength=count))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(row, row + count)), batch.column("doc_id"), pa.array(np.bincount(text, minlength=count) - 1),
                 pa.array(np.bincount(of[uses[at] > 0], minlength=count)),
                 pa.array(np.bincount(of, plain[at], count).astype(float)), pa.array(np.bincount(of, gains[at], count).astype(float)),
                 pa.ListArray.from_arrays(rare, pa.array(key[~here][order]))],
                ["row", "doc_id", "n_tokens", "n_known", "plain", "gain", "rare"])
            row += count

    scored = written(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        score, "row long, doc_id long, n_tokens long, n_known long, plain double, gain double, rare array<long>"), "scored-texts")
    rare = rare_sums(scored, seldom, 1 + total // TOKENS_PER_GROUP)
    base = F.col("plain") + F.coalesce("more_plain", F.lit(0.0)) - F.col("n_tokens") * float(np.log10(total + distinct + 1))
    return scored.join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0.0)).cast("long")).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"),
        (base + F.col("gain") + F.coalesce("more_gain", F.lit(0.0))).alias("score"))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The probability of every document, learned from six sevenths of them."""
    docs = read_table(spark, folder, "documents")
    held_out = id_hash(modulus=7) == 2
    return score_documents(docs, docs.where(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
