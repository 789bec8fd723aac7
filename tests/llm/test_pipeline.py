"""The stages that turn documents into training sequences; all texts are made up for these tests."""

from __future__ import annotations

import numpy as np

from pyspark.sql import functions as F

import corpus_pipeline
from blendstream.llm.common import written


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, source string")


def test_packed_sequences_hold_their_token_ids(spark, scratch_dir):
    mixed = corpus_pipeline.mix(spark, documents(spark, ["some words to learn from", "and a few more"]), scratch_dir)
    rows = corpus_pipeline.pack(spark, mixed, scratch_dir).collect()
    assert {r["doc_id"] for r in rows} == {0, 1}
    assert all(len(np.frombuffer(r["token_ids"], "<u4")) == r["length"] > 0 for r in rows)


def test_sequences_follow_the_training_order_through_storage(spark, scratch_dir):
    # Later documents are longer, and larger files are read first.
    docs = documents(spark, [" ".join(f"w{n * 7919 % 10007}" for n in range(1500 * (i + 1))) for i in range(8)])
    mixed = corpus_pipeline.mix(spark, docs, scratch_dir)
    stored = written(mixed.repartitionByRange(8, F.length("text")), "mixed")
    order = [r["doc_id"] for r in stored.orderBy("training_position").collect()]
    rows = corpus_pipeline.pack(spark, stored, scratch_dir).where("length = 1024").orderBy("sequence_id").collect()
    found = [r["doc_id"] for r in rows if r["start"] == 0]
    assert found == order
