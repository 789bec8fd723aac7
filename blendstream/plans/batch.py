"""Named batch jobs: each reads a data folder and returns its result DataFrame.

Every job takes ``(spark, folder)``, where ``folder`` holds the input tables
(see :mod:`blendstream.plans.tables`), and returns a DataFrame with the job's
documented columns.  Jobs that quarantine or publish write their table or
messages first, to fresh folders under the cluster's shared folder.  Nothing is
collected to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blendstream.operators import (
    baskets, catalog, decode, delivery, encode, forecast, generate, inventory, pricing, reconcile, reports,
    versions, warehouse, windows,
)
from blendstream.plans import tables as t
from blendstream.sources import exports, topics
from blendstream.schemas import PRODUCT_COLUMNS, PURCHASE_COLUMNS
from blendstream.session import new_run_dir


def _stored(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` as a table in a fresh shared folder and return that table."""
    path = new_run_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _publish(messages: DataFrame, topic: str) -> str:
    """Write the ``value`` texts as messages of ``topic`` landed in a fresh shared folder; returns the folder."""
    path = new_run_dir(messages.sparkSession, f"topics/{topic}")
    topics.write_topic(topics.to_messages(messages, topic, F.col("value")), path)
    return path


# Decoding and quarantine -------------------------------------------------------------

def decode_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Valid purchase messages as typed purchase lines."""
    return t.purchases(spark, folder).select("partition", "offset", *PURCHASE_COLUMNS)


def purchase_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase messages that cannot be decoded, with the raw payload."""
    return _stored(decode.purchase_rejects(t.purchase_messages(spark, folder)), "purchase-quarantine")


def decode_products(spark: SparkSession, folder: str) -> DataFrame:
    """Valid product messages as typed, timestamped product versions."""
    return t.versions(spark, folder).select("partition", "offset", *PRODUCT_COLUMNS)


def decode_restocks(spark: SparkSession, folder: str) -> DataFrame:
    """Valid restock messages as typed restock reports."""
    return t.restocks(spark, folder)


def topic_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Product and restock messages that cannot be decoded, with the raw payload."""
    return _stored(decode.topic_rejects(t.product_messages(spark, folder), t.restock_messages(spark, folder)),
                   "topic-quarantine")


# Pricing and product versions ------------------------------------------------------

def price_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line repriced from its flags and checked against its stated total."""
    return pricing.price_lines(t.purchases(spark, folder)).select(
        "partition", "offset", "product_id", "member_discount", "supplement_price",
        "computed_total", "total_purchase", "total_matches")


def latest_products(spark: SparkSession, folder: str) -> DataFrame:
    """The current version of each product."""
    return versions.latest_products(t.versions(spark, folder)).select(*PRODUCT_COLUMNS)


def enrich_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase lines with the attributes of their product's current version."""
    return versions.enrich_purchases(t.purchases(spark, folder), t.versions(spark, folder))


def orphan_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase lines naming no published product."""
    return versions.orphan_purchases(t.purchases(spark, folder), t.versions(spark, folder)).select(
        "partition", "offset", "transaction_time", "transaction_id", "product_id", "quantity",
        "total_purchase")


def enrich_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase lines with the product version in force at the time of sale."""
    return versions.enrich_as_of(t.purchases(spark, folder), t.versions(spark, folder))


def price_change_history(spark: SparkSession, folder: str) -> DataFrame:
    """Changes of list price or cost between consecutive product versions."""
    return versions.price_change_history(t.versions(spark, folder))


# Product reports -------------------------------------------------------------------

def product_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and units per product, best seller first (the flagship aggregate)."""
    return reports.leaderboard(reports.product_sales(t.purchases(spark, folder)))


def batch_product_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The formatted batch sales report, best seller first."""
    return reports.batch_product_sales(t.purchases(spark, folder))


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 25 best-selling products by revenue."""
    return reports.top_products(t.purchases(spark, folder), 25)


def product_sales_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Exact unit and revenue sums and the mean line total per product."""
    stats = reports.product_sales_stats(t.purchases(spark, folder))
    return reports.leaderboard(stats)


def lines_with_product_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Each line with its product's total units and revenue."""
    return reports.lines_with_product_totals(t.purchases(spark, folder))


def product_line_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's lines numbered by ascending line total."""
    return reports.product_line_ranks(t.purchases(spark, folder))


def catalog_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count of product rows, mean price, mean cost and mean gross profit."""
    return reports.catalog_summary(t.versions(spark, folder))


def enriched_product_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Units and revenue per product id, name and category."""
    enriched = versions.enrich_purchases(t.purchases(spark, folder), t.versions(spark, folder))
    return reports.leaderboard(reports.enriched_product_sales(enriched))


def minute_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Line count, units and revenue per product and epoch minute."""
    enriched = versions.enrich_purchases(t.purchases(spark, folder), t.versions(spark, folder))
    return reports.minute_rollup(enriched)


def category_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Top three products by revenue in each category."""
    return reports.category_top_products(t.purchases(spark, folder), t.versions(spark, folder), 3)


def product_gross_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, cost at the version in force, and margin per product."""
    as_of = versions.enrich_as_of(t.purchases(spark, folder), t.versions(spark, folder))
    return reports.product_gross_margin(as_of)


# Dashboard reports -------------------------------------------------------------------

def daily_category_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, units and revenue per day and category."""
    return reports.daily_category_sales(t.purchases(spark, folder), t.versions(spark, folder))


def hourly_sales_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Sales by UTC hour of day over the whole period."""
    return reports.hourly_sales_profile(t.purchases(spark, folder))


def daily_sales_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Daily lines, baskets, units, revenue and average basket value."""
    return reports.daily_sales_overview(t.purchases(spark, folder))


def member_sales_split(spark: SparkSession, folder: str) -> DataFrame:
    """Members against other buyers."""
    return reports.member_sales_split(t.purchases(spark, folder))


def supplement_attach_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Supplement take-up, units and revenue per category."""
    return reports.supplement_attach_rate(t.purchases(spark, folder), t.versions(spark, folder))


def daily_running_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per product and day, with its running total."""
    return reports.daily_running_revenue(t.purchases(spark, folder))


# Baskets ---------------------------------------------------------------------------

def basket_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row per transaction."""
    return baskets.basket_summary(t.purchases(spark, folder))


def basket_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Baskets per line count and their share."""
    return baskets.basket_size_distribution(baskets.basket_summary(t.purchases(spark, folder)))


def basket_consistency_check(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions whose lines disagree on time or membership."""
    return baskets.basket_consistency_check(t.purchases(spark, folder))


def product_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Baskets holding each pair of distinct products."""
    return baskets.product_pairs(t.purchases(spark, folder))


def basket_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate basket value percentiles per day."""
    return baskets.basket_value_quantiles(baskets.basket_summary(t.purchases(spark, folder)))


def approx_distinct_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct baskets per product and day."""
    return baskets.approx_distinct_baskets(t.purchases(spark, folder))


# Delivery ----------------------------------------------------------------------------

def delivery_delay_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate arrival delay percentiles per day."""
    return delivery.delivery_delay_profile(t.purchases(spark, folder, keep_timestamp=True))


def late_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Lines a 10-minute watermark would drop."""
    return delivery.late_purchases(t.purchases(spark, folder, keep_timestamp=True))


# Windows -----------------------------------------------------------------------------

def window_top_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Top three products in each sliding 10-minute window."""
    return windows.window_top_sellers(t.purchases(spark, folder), 3)


# Inventory ---------------------------------------------------------------------------

def _ledger(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    opening = versions.opening_stock(t.versions(spark, folder))
    return inventory.inventory_ledger(t.purchases(spark, folder), opening), opening


def inventory_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Every sale of a stocked product with its stock levels."""
    return _ledger(spark, folder)[0]


def restock_events(spark: SparkSession, folder: str) -> DataFrame:
    """Restock events implied by replaying sales against stock."""
    events = _stored(inventory.restock_events(_ledger(spark, folder)[0]), "restock-events")
    _publish(encode.encode_restock_messages(events), topics.RESTOCKS_TOPIC)
    return events


def closing_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Stock position per product at the end of the period."""
    ledger, opening = _ledger(spark, folder)
    return inventory.closing_stock(ledger, opening)


def stock_below_zero_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Sales that leave stock below zero even after restocking."""
    return inventory.stock_below_zero_lines(_ledger(spark, folder)[0])


def restock_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Reported restocking per product."""
    return inventory.restock_activity(t.restocks(spark, folder))


def restock_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reported against replayed restocks per product."""
    derived = inventory.restock_events(_ledger(spark, folder)[0])
    return inventory.restock_reconciliation(t.restocks(spark, folder), derived)


def compare_restock_policies(spark: SparkSession, folder: str) -> DataFrame:
    """Restocks and oversold stock under nine combinations of minimum level and restock amount."""
    policies = [inventory.Policy(minimum, amount) for minimum in (5, 10, 20) for amount in (10, 15, 30)]
    opening = versions.opening_stock(t.versions(spark, folder))
    return inventory.compare_restock_policies(t.purchases(spark, folder), opening, policies)


# The hours of the stock dashboard: the whole sales period, in UTC.
STOCK_FROM, STOCK_TO = "2026-03-02 00:00:00", "2026-03-30 00:00:00"


def hourly_stock_position(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's stock level at the end of every hour of the sales period."""
    return inventory.hourly_stock_position(*_ledger(spark, folder), STOCK_FROM, STOCK_TO)


# The first day to forecast; the model learns from the days before it.
FORECAST_FROM = "2026-03-23"


def forecast_product_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's expected units for the coming week, beside what was sold.

    The fitted model and the forecast's error are written as tables of their own.
    """
    units = _stored(forecast.daily_units(t.purchases(spark, folder)), "daily-units")
    fitted = forecast.fit_demand(units, FORECAST_FROM)
    model = forecast.DemandModel(_stored(fitted.rates, "demand-rates"), _stored(fitted.weekdays, "demand-weekdays"))
    expected = forecast.forecast_demand(model, units, FORECAST_FROM)
    _stored(forecast.forecast_errors(expected, units), "forecast-errors").show()
    return expected


# Warehouse ---------------------------------------------------------------------------

def load_sales_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Load all messages into a new sales warehouse; returns its control totals per landing day."""
    root = new_run_dir(spark, "sales-warehouse")
    warehouse.load_warehouse(t.purchase_messages(spark, folder), t.product_messages(spark, folder), root)
    return warehouse.read_warehouse(spark, root, "control_totals").select(
        "landed_day", "messages", "rejected", "unmatched", "loaded", "revenue")


# Catalog file ------------------------------------------------------------------------

def _catalog_rows(spark: SparkSession, folder: str) -> DataFrame:
    return t.read_table(spark, folder, "catalog_rows")


def catalog_products(spark: SparkSession, folder: str) -> DataFrame:
    """Product lines of the catalog file as typed products."""
    return catalog.catalog_products(_catalog_rows(spark, folder))


def catalog_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog lines that are not products."""
    return catalog.catalog_rejects(_catalog_rows(spark, folder))


def propensity_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Recomputed purchase weights and cumulative bounds, checked against the stored ones."""
    return catalog.propensity_ranges(_catalog_rows(spark, folder))


def nearest_propensity_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Every propensity draw with the product of the nearest bound."""
    return catalog.nearest_propensity_lookup(catalog_products(spark, folder))


def publish_catalog_messages(spark: SparkSession, folder: str) -> DataFrame:
    """One products-topic message per catalog product line."""
    products = catalog_products(spark, folder)
    messages = _stored(encode.encode_product_messages(products), "catalog-messages")
    _publish(messages, topics.PRODUCTS_TOPIC)
    return messages


# Wire formats ------------------------------------------------------------------------

def encode_purchase_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded purchase lines written back as JSON messages."""
    messages = _stored(encode.encode_purchase_messages(t.purchases(spark, folder)), "purchase-messages")
    _publish(messages, topics.PURCHASES_TOPIC)
    return messages


def load_purchase_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase lines of the valid saved export files."""
    return exports.load_purchase_exports(t.read_table(spark, folder, "purchase_exports"))


def _exported_lines(spark: SparkSession, folder: str, *names: str) -> DataFrame:
    files = [t.read_table(spark, folder, name).select("export_id", "file_name", "body") for name in names]
    return exports.load_purchase_exports(reduce(DataFrame.unionAll, files))


def reconcile_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Sale lines that the daily export files and the topic do not hold equally often."""
    return reconcile.reconcile_exports(t.purchases(spark, folder), _exported_lines(spark, folder, "daily_exports"))


def complete_purchase_history(spark: SparkSession, folder: str) -> DataFrame:
    """All sale lines of the topic and the export files; the history itself is written as a purchases table."""
    exported = _exported_lines(spark, folder, "purchase_exports", "daily_exports")
    return reconcile.history_counts(_stored(reconcile.purchase_history(t.purchases(spark, folder), exported), "purchase-history"))


AUDITED_TOPICS = (topics.PRODUCTS_TOPIC, topics.PURCHASES_TOPIC, topics.RESTOCKS_TOPIC)


def audit_topic_logs(spark: SparkSession, folder: str, names: tuple[str, ...] = AUDITED_TOPICS) -> DataFrame:
    """Repeated, missing and unreadable messages per partition of the chosen topics, read as one log."""
    tables = {topics.PRODUCTS_TOPIC: ("product_messages", decode.decode_products),
              topics.PURCHASES_TOPIC: ("purchase_messages", decode.decode_purchases),
              topics.RESTOCKS_TOPIC: ("restock_messages", decode.decode_restocks)}
    log = reduce(DataFrame.unionByName, [t.read_table(spark, folder, name) for name, _ in tables.values()])
    return reconcile.audit_logs(log, {name: tables[name][1](log.where(F.col("topic") == name)) for name in names})


def topic_feed(spark: SparkSession, folder: str) -> DataFrame:
    """All three topics as one feed of JSON-object messages."""
    return topics.topic_feed(t.product_messages(spark, folder), t.purchase_messages(spark, folder),
                             t.restock_messages(spark, folder))


# Synthetic sales ---------------------------------------------------------------------

# Generated transactions per catalog product line: the generated data set
# grows with the catalog it is drawn from.
TRANSACTIONS_PER_PRODUCT_LINE = 1000


def _model(spark: SparkSession, folder: str) -> tuple[generate.SalesModel, DataFrame]:
    products = catalog_products(spark, folder)
    n = TRANSACTIONS_PER_PRODUCT_LINE * max(products.count(), 1)
    return generate.SalesModel(n=n), products


def generate_transaction_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """A reproducible timeline of transactions."""
    model, _ = _model(spark, folder)
    return generate.transaction_timeline(spark, model)


def assign_transaction_ids(spark: SparkSession, folder: str) -> DataFrame:
    """A reproducible, hash-like id per generated transaction."""
    model, _ = _model(spark, folder)
    return generate.assign_transaction_ids(generate.transaction_timeline(spark, model), model)


def sample_memberships(spark: SparkSession, folder: str) -> DataFrame:
    """Club membership per generated transaction."""
    model, _ = _model(spark, folder)
    return generate.sample_memberships(generate.transaction_timeline(spark, model), model)


def expand_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """Generated transactions expanded into 1-3 lines."""
    model, _ = _model(spark, folder)
    return generate.expand_baskets(generate.transaction_timeline(spark, model), model) \
        .select("txn_index", "line_no", "transaction_time")


def _lines(spark: SparkSession, folder: str):
    model, products = _model(spark, folder)
    return generate.expand_baskets(generate.transaction_timeline(spark, model), model), products, model


def sample_quantities(spark: SparkSession, folder: str) -> DataFrame:
    """Units per generated line."""
    lines, _, model = _lines(spark, folder)
    return generate.sample_quantities(lines, model).select("txn_index", "line_no", "quantity")


def sample_products_nearest(spark: SparkSession, folder: str) -> DataFrame:
    """A product per generated line by nearest propensity bound."""
    lines, products, model = _lines(spark, folder)
    return generate.sample_products(lines, products, model, "nearest") \
        .select("txn_index", "line_no", "draw", "product_id")


def sample_products_cumulative(spark: SparkSession, folder: str) -> DataFrame:
    """A product per generated line in proportion to its weight."""
    lines, products, model = _lines(spark, folder)
    return generate.sample_products(lines, products, model, "cumulative") \
        .select("txn_index", "line_no", "draw", "product_id")


def sample_supplements(spark: SparkSession, folder: str) -> DataFrame:
    """Supplements per generated line."""
    lines, products, model = _lines(spark, folder)
    picked = generate.sample_products(lines, products, model, "nearest")
    return generate.sample_supplements(picked, model).select(
        "txn_index", "line_no", "product_id", "add_supplements", "supplement_price")


def generate_sales_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """A reproducible batch of priced purchase lines from the catalog.

    The product messages and restocks of the same data set are published alongside.
    """
    model, products = _model(spark, folder)
    lines = _stored(generate.generate_purchases(spark, products, model), "generated-sales")
    sales = generate.generate_sales(spark, products, model, lines=lines)
    _publish(sales.product_messages, topics.PRODUCTS_TOPIC)
    _publish(encode.encode_restock_messages(sales.restocks), topics.RESTOCKS_TOPIC)
    return sales.purchases


def export_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Saved export files that are not one valid JSON array (cut off or broken)."""
    return exports.export_rejects(t.read_table(spark, folder, "purchase_exports"))
