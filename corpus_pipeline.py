"""Turn a table of raw documents into packed training sequences.

The stages run in order, each on all that the one before it kept: documents
whose language cannot be told and toxic ones go, one document of each group of
near duplicates stays, the sources are mixed along a curriculum, and the result is
packed into sequences of equal length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blendstream.llm.common import read_table, written
from blendstream.llm.language import with_known_language
from blendstream.llm.mixing import in_training_order
from blendstream.llm.near_duplicates import without_near_duplicates
from blendstream.llm.packing import pack_documents
from blendstream.llm.tokens import default_vocabulary
from blendstream.llm.toxicity import without_toxic

# Holds each document's place in the training order between mixing and packing.
POSITION = "training_position"


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents whose language can be told."""
    return with_known_language(docs)


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that are not toxic, as learned from the folder's ``labels``."""
    return without_toxic(docs, read_table(spark, folder, "labels"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents by their sources' shares, in training order; some appear twice."""
    return in_training_order(docs, position=POSITION)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into sequences of token ids, numbered in training order."""
    ordered = docs.repartitionByRange(POSITION).sortWithinPartitions(POSITION)
    return pack_documents(ordered, default_vocabulary())


STAGES = [("language", identify_language), ("toxicity", remove_toxic), ("near duplicates", remove_near_duplicates),
          ("mixing", mix), ("packing", pack)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages on the folder's ``documents``; each stage's result is written and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
