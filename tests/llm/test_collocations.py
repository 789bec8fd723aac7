"""Phrases against counting every run of words.  All texts are made up for these tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from blendstream.llm import collocations
from blendstream.llm.common import written
from tests.llm.test_texts import ODD, table


def plain_phrases(texts, langs, least, count):
    counts, words = Counter(), Counter()
    for text, lang in zip(texts, langs):
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            found = re.findall("[^\x20\x09]+", piece)
            words[lang] += len(found)
            counts.update((lang, *found[i:i + n]) for n in range(1, 6) for i in range(len(found) - n + 1))
    candidates = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    covered = {(p[0], *p[i:j]) for p, a in candidates.items() for i in range(1, len(p)) for j in range(i + 2, len(p) + 1)
               if j - i < len(p) - 1 and a >= counts[(p[0], *p[i:j])]}
    rows = []
    for p, a in candidates.items():
        if p not in covered:
            n, cuts = words[p[0]], []
            for k in range(2, len(p)):
                left, right = counts[p[:k]], counts[(p[0], *p[k:])]
                cuts.append((1000 * a * n // (left * right), k, left, right))
            score, _, left, right = min(cuts)
            rows.append((p[0], -score, -a, " ".join(p[1:]).encode(), left, right, n))
    out, rank = [], Counter()
    for lang, score, a, phrase, left, right, n in sorted(rows):
        rank[lang] += 1
        if rank[lang] <= count:
            out.append((lang, rank[lang], phrase.decode(), -a, left, right, n, -score))
    return out


@pytest.fixture(scope="module")
def corpus():
    draw = random.Random(8)
    common, phrases = ["aa", "Bb", "cc", "É", "dd\x1f", "文字"], ["one two three four five six", "aa aa aa", "x, y z", "bb cc dd"]
    texts = [draw.choice([" ", "\t", "  ", ". ", "\n"]).join(draw.choices(common + phrases, k=draw.randint(1, 25))) for _ in range(300)]
    texts += ODD[:-1] + texts[:5]
    return texts, [[None, "en", "de", "und", ""][i % 5] for i in range(len(texts))]


@pytest.mark.parametrize(("least", "count", "bits"), [(10, 2000, 1 << 25), (3, 7, 1 << 25), (10, 2000, 64)])
def test_phrases_match_plain_counting(spark, corpus, least, count, bits):
    """With few bits most rare phrases pass the filter, which must not change the result."""
    texts, langs = corpus
    rows = collocations.collocations(table(spark, texts, lang=langs), least, count, bits).orderBy("lang", "rank").collect()
    assert [tuple(r) for r in rows] == plain_phrases(texts, langs, least, count)


def test_scores_are_exact_beyond_64_bits(spark):
    row = spark.sql("select 9000000000L a, 4000000000000L n, 9000000001L l, 3L r").selectExpr(f"{collocations.SCORE} s").first()
    assert row["s"] == 1000 * 9000000000 * 4000000000000 // (9000000001 * 3)


def test_rare_phrases_do_not_enter_the_counters(spark):
    """Every word here is frequent, but only one pair of them is."""
    draw = random.Random(3)
    common = [f"w{i}" for i in range(200)]
    texts = [" ".join(draw.choices(common, k=50)) + ". left right" for _ in range(200)]
    docs = table(spark, texts, lang=["en"] * len(texts))
    pairs = collocations.phrase_stripes(docs, 20, collocations.FILTER_BITS).where("length = 1 and next != ''").collect()
    assert [(r["prefix"], r["next"], r["n"]) for r in pairs] == [("left", "right", 200)]


def test_counters_hold_frequent_phrases_only(spark):
    """A frequent word before rare ones needs no counter: its own count is known from single words."""
    docs = table(spark, [f"often w{i}" for i in range(200)] + ["left right"] * 50, lang=["en"] * 250)
    pairs = collocations.phrase_stripes(docs, 20, collocations.FILTER_BITS).where("length > 0").collect()
    assert [(r["prefix"], r["next"], r["n"]) for r in pairs] == [("left", "right", 50)]


def test_readers_hold_few_rows_of_numbered_words(spark, monkeypatch):
    """A reader decodes a whole row group at once, and each row may be megabytes long."""
    kept = {}
    monkeypatch.setattr(collocations, "written", lambda df, name, options=None: kept.setdefault(name, written(df, name, options)))
    monkeypatch.setattr("blendstream.llm.common.SLICE_BYTES", 100)
    docs = table(spark, ["some words"] * 200, lang=[f"l{i % 50}" for i in range(200)]).coalesce(1)
    collocations.phrase_stripes(docs, 1000, 64)
    files = [pq.ParquetFile(f.removeprefix("file://")) for f in kept["numbered-words"].inputFiles()]
    sizes = [f.metadata.row_group(i).num_rows for f in files for i in range(f.metadata.num_row_groups)]
    assert sum(sizes) > 16 >= max(sizes)


def test_no_documents_give_no_phrases(spark):
    assert collocations.collocations(table(spark, ["a b"]).where("doc_id < 0")).count() == 0
