"""Spark-native analytics for a blended-drinks bar.

The package turns raw product, purchase and restock message logs (and the
product catalog file) into typed tables, enriched sales, stock ledgers,
batch reports and streaming reports.  Every operator is a function from
DataFrames to a DataFrame, so one definition serves batch jobs, Structured
Streaming jobs and ad-hoc SQL alike.

Sub-packages:

* ``functions`` - column expressions (JSON fields, flags, money, time, draws).
* ``sources``   - message topics (files or Kafka), the catalog, export files, sinks.
* ``operators`` - decoding, pricing, enrichment, reports, windows, inventory,
  catalog weights and synthetic sales generation.
* ``streaming`` - long-running jobs: windowed reports, table ingestion,
  upserts, rollups and stateful restocking.
* ``plans``     - named jobs that read a folder of tables and return a result.
"""

__version__ = "0.1.0"
