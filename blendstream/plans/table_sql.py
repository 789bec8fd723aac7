"""The shop's SQL reports, run with Spark SQL over the ingested tables.

The tables are ``products`` (every product version), ``purchases`` (every
purchase line) and ``purchases_enriched`` (lines with their product's current
attributes).  :func:`register_tables` exposes them to SQL from a data folder;
streaming ingestion (:mod:`blendstream.streaming.jobs`) keeps the same tables
as catalog tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blendstream.operators import versions
from blendstream.plans import tables as t
from blendstream.schemas import PRODUCT_TABLE_COLUMNS, PURCHASE_COLUMNS
from blendstream.sources.sinks import register_views

# Count of product rows, mean list price, mean cost and mean gross profit.
CATALOG_SUMMARY_SQL = """
SELECT COUNT(product_id) AS product_count,
       CAST(ROUND(CAST(SUM(price) AS DECIMAL(38,12)) / COUNT(price), 6) AS DECIMAL(16,6)) AS avg_price,
       CAST(ROUND(CAST(SUM(cogs) AS DECIMAL(38,12)) / COUNT(cogs), 6) AS DECIMAL(16,6)) AS avg_cogs,
       CAST(CAST(ROUND(CAST(SUM(price) AS DECIMAL(38,12)) / COUNT(price), 6) AS DECIMAL(16,6))
            - CAST(ROUND(CAST(SUM(cogs) AS DECIMAL(38,12)) / COUNT(cogs), 6) AS DECIMAL(16,6))
            AS DECIMAL(17,6)) AS avg_gross_profit
FROM products
"""

# Exact unit and revenue sums (scale 2, rounded once after summing) and mean line total per product.
PRODUCT_SALES_STATS_SQL = """
SELECT product_id,
       CAST(SUM(quantity) AS DECIMAL(20,2)) AS quantity,
       CAST(SUM(total_purchase) AS DECIMAL(28,2)) AS sales,
       CAST(ROUND(CAST(SUM(total_purchase) AS DECIMAL(38,12)) / COUNT(*), 6) AS DECIMAL(22,6)) AS avg_sale
FROM purchases
GROUP BY product_id
ORDER BY sales DESC, product_id
"""

# Units and revenue per product id, name and category over enriched lines.
ENRICHED_PRODUCT_SALES_SQL = """
SELECT product_id, product_name, product_category,
       CAST(SUM(purchase_quantity) AS BIGINT) AS quantity,
       CAST(SUM(total_purchase) AS DECIMAL(28,2)) AS sales
FROM purchases_enriched
GROUP BY product_id, product_name, product_category
ORDER BY sales DESC, product_id
"""


def register_tables(spark: SparkSession, folder: str) -> None:
    """Expose ``products``, ``purchases`` and ``purchases_enriched`` of a data folder to SQL."""
    lines = t.purchases(spark, folder)
    product_versions = t.versions(spark, folder)
    register_views(spark, {
        "products": product_versions.select(*PRODUCT_TABLE_COLUMNS),
        "purchases": lines.select(*PURCHASE_COLUMNS),
        "purchases_enriched": versions.enrich_purchases(lines, product_versions, keep=()),
    })


def run_sql(spark: SparkSession, folder: str, sql: str) -> DataFrame:
    """Run one of the reports (or any SQL) over the registered tables."""
    register_tables(spark, folder)
    return spark.sql(sql)
