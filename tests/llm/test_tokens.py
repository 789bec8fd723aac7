"""Encoding, decoding and aligning tokens, against the tokenizer libraries' own calls.

All texts are made up for these tests.
"""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from blendstream.llm import byte_pairs, token_alignment
from tests.llm.test_texts import ODD, invented, table

SPECIAL = ["x <|endoftext|> y", " <|endoftext|>", "<s> a </s><unk>", "a▁b", "ends in spaces   ", "ends in one ", "x  y ", "  leads with two", "\ttab\r\n\r\nlines\x1f\x85",
           "naïve café — “quotes” 漢字かな交じり文 🍓🍓", "a\x00b", "it's we'll I'd 1234567 !!!???", "new\n \n lines \n"]


def test_ids_equal_those_of_one_call_and_decode_to_the_text(spark):
    texts = ODD + SPECIAL + invented(30)
    ranks = byte_pairs.default_ranks()
    coder = byte_pairs.encoding(ranks)
    encoded = byte_pairs.encode_texts(table(spark, texts), ranks)
    rows = {r["doc_id"]: r for r in byte_pairs.decode_texts(encoded, ranks).collect()}
    for i, text in enumerate(texts):
        assert np.frombuffer(rows[i]["token_ids"], "<u4").tolist() == coder.encode_ordinary(text or "")
        assert rows[i]["decoded"] == (text or "").encode()


def test_cut_texts_have_the_ids_of_whole_ones(monkeypatch):
    coder = byte_pairs.encoding(byte_pairs.default_ranks())
    texts = [t for t in ODD + SPECIAL + [" ".join(invented(20, 5)), "a" + " " * 9 + "b" + "\n" * 7, " " * 30 + "x", "w　　  z"] if t]
    expected = [coder.encode_ordinary(t) for t in texts]
    monkeypatch.setattr(byte_pairs, "LONG_TEXT", 5)
    monkeypatch.setattr(byte_pairs, "LONG_GAP", byte_pairs.re.compile(f"[{byte_pairs.SPACE}]{{3,}}"))
    assert [byte_pairs.encode(coder, t).tolist() for t in texts] == expected


def test_endless_white_space_is_encoded():
    coder = byte_pairs.encoding(byte_pairs.default_ranks())
    text = "start" + " " * 1_500_000 + "word" + "\n" * 1_500_000
    assert coder.decode_bytes(byte_pairs.encode(coder, text).tolist()) == text.encode()


def plain_alignment(texts):
    """Token groups and links by comparing every pair of tokens' byte ranges."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    values = token_alignment.byte_values()
    results, seen = [], Counter()
    for text in texts:
        source = (" " + text).encode() if text else b""
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        of_a = [bytes(values[c] for c in first.id_to_token(i)) for i in a]
        of_b = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
                for i in b]
        if b"".join(of_a) != source or b"".join(of_b) != source:
            a, b, of_a, of_b = [], [], [], []
        ends = [np.cumsum([0] + [len(t) for t in side]).tolist() for side in (of_a, of_b)]
        links = [(x, y) for i, x in enumerate(a) for j, y in enumerate(b)
                 if max(ends[0][i], ends[1][j]) < min(ends[0][i + 1], ends[1][j + 1])]
        shared = sorted(set(ends[0]) & set(ends[1]))
        groups = [",".join(str(x) for i, x in enumerate(a) if s <= ends[0][i] < e) + "|"
                  + ",".join(str(y) for j, y in enumerate(b) if s <= ends[1][j] < e) for s, e in zip(shared, shared[1:])]
        results.append((len(a), len(b), ";".join(groups), links))
        seen.update(set(links))
    best = {}
    for (x, _), n in seen.items():
        best[x] = max(n, best.get(x, 0))
    return [(a, b, len(groups.split(";")) if groups else 0, len(links), groups, sum(seen[p] == best[p[0]] for p in links),
             sum(seen[p] for p in links)) for a, b, groups, links in results]


@pytest.mark.parametrize("share", [token_alignment.COMMON_SHARE, 2e-3, 1.0])
def test_groups_and_links_match_all_pairs(spark, monkeypatch, share):
    """With greater shares, more pairs get their counts by a join."""
    monkeypatch.setattr(token_alignment, "COMMON_SHARE", share)
    texts = ODD[:-1] + SPECIAL + invented(20, 6) + ["Entirely ordinary sentences, misaligned occasionally: tokenizers disagree."] * 3
    aligned = token_alignment.aligned_tokens(table(spark, texts), token_alignment.default_vocabulary(), token_alignment.default_pieces())
    rows = {r["doc_id"]: r for r in token_alignment.with_link_counts(aligned).collect()}
    for i, expected in enumerate(plain_alignment(texts)):
        assert tuple(rows[i][c] for c in ("n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum")) == expected, texts[i]


def test_long_chains_of_overlaps_end_in_one_group():
    a, b = np.arange(2, 2002, 2), np.append(np.arange(1, 2000, 2), 2000)
    assert set(token_alignment.last_tokens(a, b).tolist()) == {len(b) - 1}


def test_empty_tables_and_repeated_rows(spark):
    docs = table(spark, ["one two", None])
    ranks = byte_pairs.default_ranks()
    nothing = docs.where("doc_id < 0")
    assert byte_pairs.decode_texts(byte_pairs.encode_texts(nothing, ranks), ranks).count() == 0
    names = (token_alignment.default_vocabulary(), token_alignment.default_pieces())
    assert token_alignment.with_link_counts(token_alignment.aligned_tokens(nothing, *names)).count() == 0
    twice = docs.unionAll(docs)
    rows = token_alignment.with_link_counts(token_alignment.aligned_tokens(twice, *names)).collect()
    assert sorted((r["doc_id"], r["n_links"], r["count_sum"]) for r in rows) == [(0, 2, 4)] * 2 + [(1, 0, 0)] * 2
