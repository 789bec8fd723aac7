"""Batch sinks: console, tables, and quarantine folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def to_console(df: DataFrame, rows: int = 25, truncate: bool = False) -> None:
    """Print the first ``rows`` rows untruncated; only those rows reach the driver."""
    df.show(rows, truncate=truncate)


def register_views(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    """Expose DataFrames to SQL under their names (temporary views of this session)."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                max_rows_per_file: int | None = None, mode: str = "append") -> None:
    """Write a DataFrame as a Parquet table (e.g. a quarantine of rejected messages)."""
    writer = df.write.mode(mode)
    if max_rows_per_file:
        writer = writer.option("maxRecordsPerFile", max_rows_per_file)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
