"""Saved batch export files of purchases: one multi-line JSON array per file.

Files are landed as rows (``export_id, file_name, exported_at, body``).  A
file whose body is not exactly one JSON array (cut off, broken) is rejected
whole; the elements of a valid array are read with the purchase field rules.
Each file is parsed and exploded inside one task; files are spread over
tasks, so the work grows with the number of files, not their total size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blendstream.functions.json import is_single, wrapped_payload
from blendstream.operators.decode import PURCHASE_FIELDS, PURCHASE_REQUIRED, read_fields
from blendstream.schemas import PURCHASE_COLUMNS


def _parsed(exports: DataFrame) -> DataFrame:
    # The parse has a projection of its own, so each file is parsed once.
    parsed = exports.select("export_id", "file_name", "body", wrapped_payload(F.col("body")).alias("_w"))
    elements = F.try_variant_get(F.col("_w"), "$[0]", "array<variant>")
    return parsed.select("export_id", "file_name",
                         F.when(is_single(F.col("body"), F.col("_w"), "["), elements).alias("_elements"))


def load_purchase_exports(exports: DataFrame) -> DataFrame:
    """Purchase lines of valid export files, with the 1-based position of each element."""
    elements = _parsed(exports).where(F.col("_elements").isNotNull()) \
        .select("export_id", F.posexplode("_elements").alias("_pos", "_el"))
    typed = read_fields(elements, F.col("_el"), PURCHASE_FIELDS, PURCHASE_REQUIRED,
                        ["export_id", "_pos"])
    return typed.where(F.col("_valid")).select(
        "export_id", (F.col("_pos") + F.lit(1)).cast("int").alias("element"), *PURCHASE_COLUMNS)


def export_rejects(exports: DataFrame) -> DataFrame:
    """Export files whose body is not one valid JSON array."""
    return _parsed(exports).where(F.col("_elements").isNull()).select("export_id", "file_name")


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Land a folder of export files as rows, one per file, keeping the whole text."""
    files = spark.read.option("wholetext", "true").text(path) \
        .select(F.input_file_name().alias("file_name"), F.col("value").alias("body"))
    return files.select(F.xxhash64("file_name").alias("export_id"), "file_name",
                        F.current_timestamp().alias("exported_at"), "body")
