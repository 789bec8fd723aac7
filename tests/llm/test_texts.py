"""Operators on documents, against brute force and exact round trips.

All texts, toxic ones included, are made up for these tests.
"""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from blendstream.llm import (
    language, language_model, mixing, near_duplicates, packing, token_files, toxicity,
)
from blendstream.llm.common import words
from blendstream.llm.tokens import default_vocabulary

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, score double, family string"
ODD = [None, "", " \t\n", "one", "two words", "½5 ½5a  it's\n\n <|endoftext|> МоскваABC", "long " * 3000 + "tail"]


def invented(count: int, seed: int = 1) -> list[str]:
    draw = random.Random(seed)
    vocabulary = ["".join(draw.choices("abcdefgh", k=draw.randint(2, 6))) for _ in range(400)]
    return [" ".join(draw.choices(vocabulary, k=draw.randint(30, 60))) for _ in range(count)]


def table(spark, texts, **columns):
    """Documents 0, 1, 2, ... with columns whose names clash with the operators' own."""
    rows = [(i, t, columns.get("lang", [None] * len(texts))[i], columns.get("source", ["s"] * len(texts))[i], 7, 0.5, "x")
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def ids_of(texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return [e.ids for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_packed_pieces_hold_every_id_once_without_padding(spark):
    texts = ODD + invented(40)
    rows = packing.pack_documents(table(spark, texts), default_vocabulary(), capacity=64).collect()
    expected = [ids + [0] for ids in ids_of(texts)]
    for i, ids in enumerate(expected):
        pieces = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["start"])
        assert b"".join(r["token_ids"] for r in pieces) == np.array(ids, "<u4").tobytes()
        assert {r["doc_tokens"] for r in pieces} == {len(ids)}
    for sequence in {r["sequence_id"] for r in rows}:
        inside = sorted((r["offset"], r["length"]) for r in rows if r["sequence_id"] == sequence)
        length = sum(n for _, n in inside)
        assert [o for o, _ in inside] == [sum(n for _, n in inside[:i]) for i in range(len(inside))]
        assert length <= 64 and length & (length - 1) == 0


def test_token_files_give_back_every_document(spark, scratch_dir):
    texts = ODD + invented(60)
    manifest = token_files.write_token_files(table(spark, texts), default_vocabulary(), f"{scratch_dir}/ids", length=16)
    rows = sorted(token_files.read_token_files(manifest).collect())
    start = 0
    for row, ids in zip(rows, ids_of(texts), strict=True):
        assert tuple(row)[1:] == (start, len(ids) + 1, crc(ids + [2]))
        start += len(ids) + 1


def brute_groups(texts):
    sets = []
    for text in texts:
        w = words(text)
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    return [(i, len(s), g, g == i) for i, (s, g) in enumerate(zip(sets, group))]


@pytest.mark.parametrize("block", [near_duplicates.SHINGLES_PER_BLOCK, 300])
def test_near_duplicate_groups_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "SHINGLES_PER_BLOCK", block)
    texts, draw = invented(12, 2), random.Random(3)
    for text in texts[:6]:  # near copies of near copies, so that groups hold chains
        for _ in range(4):
            w = text.split()
            w[draw.randrange(len(w))] = "changed"
            text = " ".join(w)
            texts.append(text)
    texts += ODD + [texts[0].upper(), "one", "two words"]
    rows = near_duplicates.near_duplicate_groups(table(spark, texts)).collect()
    assert sorted(map(tuple, rows)) == brute_groups(texts)


def test_large_families_of_short_texts_are_cut_into_blocks(spark):
    texts = spark.range(30_000).selectExpr("id % 2 as family", "26 as n_shingles")
    assert all(15_000 / r["blocks"] <= 2_000 for r in near_duplicates.family_blocks(texts).collect())


def test_one_document_of_each_group_stays(spark):
    docs = table(spark, ["a b c d e f", "a b c d e f", "other words stand here", None])
    kept = near_duplicates.without_near_duplicates(docs.unionAll(docs))
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [0, 2, 3]


def test_mix_meets_its_targets_to_the_word(spark):
    texts = invented(60, 4) + [None, ""]
    sources = [["a", "b", "c", None][i % 4] for i in range(len(texts))]
    rows = mixing.mix_sources(table(spark, texts, source=sources)).collect()
    assert all(r["size"] == len(words(texts[r["doc_id"]])) and r["taken"] <= 2 * r["size"] for r in rows)
    assert all(r["positions"] == sorted(r["positions"]) and all(0 <= p <= 1 for p in r["positions"]) for r in rows)
    sizes = {s: sum(r["size"] for r in rows if r["source"] == s) for s in set(sources)}
    weights, level = dict(zip(["a", "b", "c", None], [3, 1, 2, 3])), 0.0
    low, high = 0.0, 1e9
    for _ in range(200):
        level = (low + high) / 2
        total = sum(min(level * weights[s], 2 * n) for s, n in sizes.items())
        low, high = (low, level) if total > 1.5 * sum(sizes.values()) else (level, high)
    for source, size in sizes.items():
        own = [r for r in rows if r["source"] == source]
        assert own[0]["target"] == pytest.approx(min(level * weights[source], 2 * size))
        assert sum(r["taken"] for r in own) == pytest.approx(own[0]["target"], abs=1)


def test_training_order_keeps_columns(spark):
    docs = table(spark, invented(30, 5))
    ordered = mixing.in_training_order(docs)
    assert ordered.columns == docs.columns and ordered.count() >= 30


def test_language_is_found_for_unseen_texts(spark):
    samples = {"xx": "the river runs over the old stones and the", "yy": "der fluss läuft über die alten steine und",
               "zz": "la rivière court sur les vieilles pierres et"}
    draw, texts, langs = random.Random(6), [], []
    for i in range(90):
        lang = list(samples)[i % 3]
        texts.append(" ".join(draw.choices(samples[lang].split(), k=12)))
        langs.append(lang)
    texts += [None, "", "12 34!", "über die steine " * 2000]
    docs = table(spark, texts, lang=langs + [None] * 4)
    model = language.fit(docs.where("doc_id % 3 = doc_id % 2 or doc_id % 4 > 0"))
    rows = {r["doc_id"]: r for r in language.identify(docs, model).collect()}
    assert [rows[i]["lang_pred"] for i in range(90)] == langs
    assert [rows[90 + i]["lang_pred"] for i in range(4)] == ["und", "und", "und", "yy"]
    assert all(0 <= r["score"] <= 1 for r in rows.values())
    assert language.fit(docs.where("lang = 'none'")) is None
    assert {r["lang_pred"] for r in language.identify(docs, None).collect()} == {"und"}


def test_toxic_texts_are_found_and_clean_ones_left(spark):
    texts = invented(300, 7)
    toxic = [i % 5 == 0 for i in range(300)]
    texts = [t + " you zzinsult" * 2 if bad else t for t, bad in zip(texts, toxic)] + [None, ""]
    docs = table(spark, texts)
    labels = spark.createDataFrame([(i, 1, int(bad)) for i, bad in enumerate(toxic[:200])] + [(None, 1, 1), (250, None, 0)],
                                   "doc_id long, quality int, toxic int")
    rows = toxicity.score_toxicity(docs, toxicity.fit_chain(docs, labels)).collect()
    assert {r["doc_id"] for r in rows if r["is_toxic"]} == {i for i, bad in enumerate(toxic) if bad}
    assert toxicity.fit_chain(docs, labels.limit(0)) is None
    assert toxicity.without_toxic(docs, labels).columns == docs.columns


def test_word_scores_match_a_plain_count(spark):
    texts = invented(50, 8) + ODD
    docs = table(spark, texts)
    rows = sorted(language_model.score_documents(docs, docs.where("doc_id % 7 != 2")).collect())
    known: dict = {}
    for i, text in enumerate(texts):
        for word in [*words(text), None] if i % 7 != 2 else []:
            known[word] = known.get(word, 0) + 1
    total = sum(known.values())
    for row, text in zip(rows, texts, strict=True):
        tokens = [*words(text), None]
        base = sum(np.log10((known.get(w, 0) + 1) / (total + len(known) + 1)) for w in tokens)
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(tokens), sum(w in known for w in tokens), total)
        assert row["base_score"] == pytest.approx(base) and row["score"] < 0


def plain_tree(texts):
    """A suffix tree of plain dictionaries: the chance of a word after the words before it."""
    least, followed = language_model.LEAST_COUNT, language_model.LEAST_FOLLOWED
    prior, longest = language_model.PRIOR, language_model.LONGEST_CONTEXT
    after: dict = {}
    for text in texts:
        tokens = ["<", *words(text), ">"]
        for i in range(1, len(tokens)):
            for k in range(min(i, longest) + 1):
                counter = after.setdefault(tuple(tokens[i - k:i]), {})
                counter[tokens[i]] = counter.get(tokens[i], 0) + 1
    total, distinct = sum(after[()].values()), len(after[()])
    states: dict = {}

    def chance(context, word):
        while context and context not in states:
            context = context[1:]
        if not context:
            return (after[()].get(word, 0) + 1) / (total + distinct + 1)
        often, times = states[context]
        seen = often.get(word, 0)
        return (seen + (times - sum(often.values()) + prior) * chance(context[1:], word)) / (times + prior)

    for context in sorted(filter(None, after), key=len):
        often = {w: n for w, n in after[context].items() if n >= followed}
        times = sum(after[context].values())
        if times >= least and often:
            expected = {w: chance(context[1:], w) for w in after[()]}
            states[context] = often, times
            own = {w: chance(context, w) for w in expected}
            unseen = 1 - sum(own.values())
            rest = (times - sum(often.values()) + prior) / (times + prior)
            if sum(p * np.log(p / expected[w]) for w, p in own.items()) + unseen * np.log(rest) < language_model.LEAST_DIVERGENCE:
                del states[context]
    return chance, states


def habitual(count: int, seed: int) -> list[str]:
    """Made-up texts of few words, in which the two words before make the next one likely."""
    draw = random.Random(seed)
    texts = []
    for _ in range(count):
        text = [draw.randrange(8), draw.randrange(8)]
        for _ in range(draw.randint(20, 60)):
            text.append((text[-1] * 3 + text[-2]) % 8 if draw.random() < 0.6 else draw.randrange(12))
        texts.append(" ".join(f"w{i}" for i in text))
    return texts


@pytest.mark.parametrize("looked_up", [0, 50, 10_000])
def test_tree_scores_match_a_plain_tree(spark, monkeypatch, looked_up):
    # All other sequences are looked up by a join, so the three numbers cover both ways.
    monkeypatch.setattr(language_model, "LOOKED_UP", looked_up)
    training, texts = habitual(120, 3), habitual(20, 4) + habitual(5, 3) + ODD
    chance, states = plain_tree(training)
    assert {len(s) for s in states} == {1, 2, 3}
    rows = sorted(language_model.score_documents(table(spark, texts), table(spark, training)).collect())
    for row, text in zip(rows, texts, strict=True):
        tokens = ["<", *words(text), ">"]
        score = sum(np.log10(chance(tuple(tokens[max(0, i - 3):i]), tokens[i])) for i in range(1, len(tokens)))
        assert row["score"] == pytest.approx(score)


def test_word_probabilities_add_up(spark):
    training = habitual(120, 3)
    known = sorted({w.decode() for text in training for w in words(text)})
    # The chance of each next word is what it adds to a text's score, apart from the end after it.
    chance, _ = plain_tree(training)
    start = "w1 w2 w5"
    rows = sorted(language_model.score_documents(table(spark, [f"{start} {w}" for w in [*known, "unknown"]]), table(spark, training)).collect())
    before = ["<", *words(start)]
    prefix = sum(np.log10(chance(tuple(before[max(0, i - 3):i]), before[i])) for i in range(1, 4))
    ends = [np.log10(chance((*before[-2:], w.encode()), ">")) for w in [*known, "unknown"]]
    after = np.log10(chance(tuple(before[-3:]), ">"))
    assert sum(10 ** (r["score"] - prefix - end) for r, end in zip(rows, ends, strict=True)) + 10 ** after == pytest.approx(1)


def test_tree_predicts_unseen_texts_better_than_word_counts(spark):
    rows = language_model.score_documents(table(spark, habitual(30, 9)), table(spark, habitual(300, 8))).collect()
    assert sum(r["score"] for r in rows) > 0.85 * sum(r["base_score"] for r in rows)


def test_few_foreign_sequences_are_looked_up(spark):
    """Three million marked sequences must not let many others through."""
    marks = language_model.marks_of(spark.range(3_000_000).selectExpr("xxhash64(id) as key"))
    own, others = (np.array([r["key"] for r in spark.range(start, start + 20_000).selectExpr("xxhash64(id) as key").collect()]).view(np.uint64)
                   for start in (0, 5_000_000))
    assert language_model.marked(marks, own).all() and language_model.marked(marks, others).mean() < 0.02


def test_rare_sequences_travel_in_arrays(spark):
    """However many rare keys texts have, there is one row for each text and what its keys add."""
    texts = spark.createDataFrame([(1, [5, 5, 7, -8]), (1 << 40, [5, 9]), (3, []), (4, [6])], "row long, rare array<long>")
    tree = spark.createDataFrame([(5, 9, 0.0), (7, 0, 0.5), (-8, 0, -2.0), (10, 99, 1.0)], "key long, uses long, gain double")
    for groups in (1, 3, 50):
        found = {r["row"]: tuple(r)[1:] for r in language_model.rare_sums(texts, tree, groups).collect()}
        assert found == {1: (2, 2, -1.5), 1 << 40: (1, 1, 0)}


def test_contexts_are_kept_however_large_the_corpus(spark):
    often, seldom = "a a a a a a a a " * 40_000, "b c " * 60
    tree, total, _ = language_model.suffix_tree(table(spark, [often, seldom]))
    b, c = (np.array([language_model.xxhash.xxh3_64_intdigest(w)], np.uint64) for w in (b"b", b"c"))
    key = int(language_model.extended(b, c).view(np.int64)[0])
    assert total > 300_000 and tree.where(f"key = {key}").first()["gain"] > 1


@pytest.mark.parametrize("job", [packing.packed_digest, near_duplicates.near_duplicate_groups, mixing.mix_sources,
                                 mixing.in_training_order, language.with_known_language,
                                 lambda d: language_model.score_documents(d, d)])
def test_empty_tables_give_empty_results(spark, job):
    assert job(table(spark, ["x"]).limit(0)).count() == 0
