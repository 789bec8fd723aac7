"""Operators on embeddings and web pages, against brute force and exact round trips."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pytest
import zstandard

from blendstream.llm import vector_duplicates, vector_search, web_archive

ODD = [None, [0.0] * 8, [float("nan")] + [1.0] * 7, [float("inf")] + [1.0] * 7, [None] + [1.0] * 7]


def table(spark, vectors):
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], 1, 2) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, rank int").repartition(3)


def clustered(count, seed):
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(count // 5, 8))
    return (centres[draw.integers(0, len(centres), count)] + draw.normal(size=(count, 8)) * 0.25).astype(np.float32)


@pytest.mark.parametrize("tile", [vector_duplicates.VECTORS_PER_TILE, 60])
def test_vector_links_match_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(vector_duplicates, "VECTORS_PER_TILE", tile)
    vectors = clustered(200, 1)
    vectors[150:160] = vectors[3]
    rows = sorted(vector_duplicates.vector_links(table(spark, [*vectors, *ODD])).collect())
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    linked = unit @ unit.T >= 0.9
    group = np.arange(200)
    for _ in range(200):
        group = np.array([group[row].min() for row in linked])
    assert [r["n_links"] for r in rows] == [*(linked.sum(1) - 1), *[0] * len(ODD)]
    assert [r["component_id"] for r in rows] == [*group, *range(200, 200 + len(ODD))]
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in rows)


def test_search_finds_the_nearest(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "ROWS_PER_PART", 200)
    monkeypatch.setattr(vector_search, "CANDIDATES_PER_BLOCK", 150)
    vectors = clustered(1500, 2)
    vectors[40:70] = vectors[39]  # ties go to the smaller id
    data = table(spark, [*vectors, *ODD])
    rows = vector_search.nearest_neighbours(data, data.where("vec_id % 20 = 0")).collect()
    hits = 0
    for query in range(0, 1500, 20):
        score = (vectors.astype(float) * vectors[query].astype(float)).sum(1)
        score[query] = -np.inf
        true = np.lexsort((np.arange(1500), -score))[:20]
        found = sorted((r["rank"], r["vec_id"], r["score"]) for r in rows if r["query_id"] == query)
        assert [r[0] for r in found] == list(range(1, 21)) and all(s == pytest.approx(score[v], abs=1e-12) for _, v, s in found)
        hits += len({v for _, v, _ in found} & set(true.tolist()))
        if query == 40:
            assert [v for _, v, _ in found][:2] == true.tolist()[:2]
    assert hits / (75 * 20) >= 0.9
    few = table(spark, vectors[:5])
    assert vector_search.nearest_neighbours(few, few.where("vec_id = 0")).count() == 4


def test_queries_in_small_parts_get_all_their_neighbours(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "ROWS_PER_PART", 100)
    vectors = clustered(1000, 3)
    vectors[100:] = vectors[0]  # all filed under one part, so the others are nearly empty
    data = table(spark, vectors)
    rows = vector_search.nearest_neighbours(data, data.where("vec_id < 100"), recall=0.01).collect()
    assert sorted((r["query_id"], r["rank"]) for r in rows) == [(q, k) for q in range(100) for k in range(1, 21)]


def test_empty_vector_tables(spark):
    none = table(spark, ODD).limit(0)
    assert vector_duplicates.vector_links(none).count() == 0
    assert vector_search.nearest_neighbours(none, none).count() == 0


def test_archives_give_back_every_page(spark, scratch_dir):
    """The pages are made up for this test."""
    long, short = "<p>é" + "same " * 60, "<p>short"
    html = [long, short, None, "", long, short, "<html>" + "x" * 400_000, long]
    pages = spark.createDataFrame([(i, None if i == 3 else f"http://a.test/{i}\r\nx", h) for i, h in enumerate(html)],
                                  "page_id long, url string, html string").repartition(2)
    archives = web_archive.write_archives(pages, f"{scratch_dir}/warc")
    for name in os.listdir(f"{scratch_dir}/warc"):  # the dictionary comes first, with no other compression around it
        with open(f"{scratch_dir}/warc/{name}", "rb") as stored:
            assert int.from_bytes(stored.read(4), "little") == web_archive.DICTIONARY_FRAME
    rows = web_archive.read_archives(archives).collect()
    assert len(rows) == len(html)
    for row in rows:
        page = int(row["record_id"].removeprefix("urn:page:"))
        payload = (html[page] or "").encode()
        revisit = page in (4, 7)
        assert row["record_type"] == ("revisit" if revisit else "response")
        assert row["refers_to"] == ("urn:page:0" if revisit else None)
        assert (row["payload_bytes"], row["payload_digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert revisit or row["payload"] == payload
    assert web_archive.read_archives(web_archive.write_archives(pages.limit(0), f"{scratch_dir}/none")).count() == 0


def test_malformed_records_are_refused():
    good = web_archive.record({"WARC-Type": "response", "WARC-Record-ID": "<a>", "WARC-Date": "2026-01-01T00:00:00Z"}, b"xyz")
    assert web_archive.parse_record(good)[1] == b"xyz"
    for bad in (good[:-1], good.replace(b"Length: 3", b"Length: 4"), good.replace(b"WARC/1.1", b"WRC/1.1"), b""):
        with pytest.raises(ValueError):
            web_archive.parse_record(bad)


def test_each_length_of_vectors_is_compared_by_itself(spark):
    long, short = clustered(60, 4), clustered(40, 5)[:, :3]
    short[5:8] = short[4]
    data = table(spark, [*long, *short])
    links = {r["vec_id"]: r for r in vector_duplicates.vector_links(data).collect()}
    near = vector_search.nearest_neighbours(data, data, count=5).collect()
    for first, vectors in ((0, long.astype(float)), (60, short.astype(float))):
        unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
        assert [links[first + i]["n_links"] for i in range(len(unit))] == ((unit @ unit.T >= 0.9).sum(1) - 1).tolist()
        for i, row in enumerate(vectors @ vectors.T):
            row[i] = -np.inf
            found = sorted((r["rank"], r["score"]) for r in near if r["query_id"] == first + i)
            assert [s for _, s in found] == pytest.approx(sorted(row, reverse=True)[:5])


@pytest.mark.parametrize("dictionary", [None, "plain", "compressed"])
def test_archives_of_other_writers_are_read(spark, scratch_dir, dictionary):
    """The records are made up for this test."""
    named = {"WARC-Date": "2026-01-01T00:00:00Z"}
    http = {"Content-Type": "application/http; msgtype=response"}
    records = [
        ({"WARC-Type": "warcinfo", "WARC-Record-ID": "<urn:1>", "Content-Type": "application/warc-fields"}, b"software: other\r\n"),
        ({"WARC-Type": "request", "WARC-Record-ID": "<urn:2>", "Content-Type": "application/http; msgtype=request"}, b"GET / HTTP/1.1\r\n\r\n"),
        ({"WARC-Type": "response", "WARC-Record-ID": "<urn:3>", **http}, b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\nbody\r\n\r\nmore"),
        ({"WARC-Type": "response", "WARC-Record-ID": "<urn:4>", "WARC-Payload-Digest": "sha1:ABC", **http}, b"HTTP/1.1 200 OK\r\n\r\nx"),
        ({"WARC-Type": "metadata", "WARC-Record-ID": "<urn:5>"}, b"")]
    content = b"WARC/1.1 WARC-Type: response HTTP/1.1 200 OK" * 4
    learned = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT) if dictionary else None
    stored = zstandard.compress(content) if dictionary == "compressed" else content
    head = web_archive.DICTIONARY_FRAME.to_bytes(4, "little") + len(stored).to_bytes(4, "little") + stored if dictionary else b""
    compressor = zstandard.ZstdCompressor(dict_data=learned) if learned else zstandard.ZstdCompressor()
    with open(f"{scratch_dir}/other.warc.zst", "wb") as out:
        out.write(head + b"".join(compressor.compress(web_archive.record({**h, **named}, block)) for h, block in records))
    rows = web_archive.read_archives(spark.createDataFrame([(f"{scratch_dir}/other.warc.zst",)], "path string")).collect()
    assert [(r["record_id"], bytes(r["payload"])) for r in rows] == [
        ("urn:1", b"software: other\r\n"), ("urn:2", b""), ("urn:3", b"body\r\n\r\nmore"), ("urn:4", b"x"), ("urn:5", b"")]
    assert rows[3]["payload_digest"] == "sha1:ABC" and len(rows[2]["payload_digest"]) == 64
