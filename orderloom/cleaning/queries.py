"""Cleaning queries over the raw Parquet tables in ``data_dir``. Side outputs are written under ``out_dir``."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.cleaning import catalog, customers, faults, orders, rates
from orderloom.cleaning.layer import clean_feeds, store_clean_layer
from orderloom.sources.tables import read_raw_tables, read_table
from orderloom.sources.warehouse import Warehouse


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one current, normalised row per customer."""
    return customers.clean_customers(read_table(spark, data_dir, "raw_customers"))


def clean_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category hierarchy with trimmed names and each category's group."""
    return catalog.clean_categories(read_table(spark, data_dir, "raw_categories"))


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalised price list with each product's category and group."""
    return catalog.clean_products(
        read_table(spark, data_dir, "raw_products"), clean_categories(spark, data_dir)
    )


def clean_rates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the first rate per date and currency. Undated quotes are written to ``rejects/undated_rates``."""
    raw_rates = read_table(spark, data_dir, "raw_rates")
    Warehouse(spark, out_dir).write(
        "rejects", "undated_rates", rates.filter_undated_quotes(raw_rates)
    )
    return rates.clean_rates(raw_rates)


def normalize_order_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return normalised, deduplicated order lines. Undated rows are written to ``rejects/undated_orders``."""
    raw_orders = read_table(spark, data_dir, "raw_orders")
    Warehouse(spark, out_dir).write(
        "rejects", "undated_orders", orders.undated_rows(raw_orders)
    )
    return orders.normalize_order_lines(raw_orders)


def flag_order_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all normalised lines with the four rule flags and the highest-priority fault reason."""
    feeds = read_raw_tables(spark, data_dir)
    return faults.flag_faults(
        orders.normalize_order_lines(feeds.orders), feeds.customers, feeds.products
    )


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all normalised lines, flagged and priced in USD."""
    return clean_feeds(read_raw_tables(spark, data_dir)).orders


def export_clean_layer(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    compression: str = "gzip",
) -> DataFrame:
    """Write the five clean tables as CSV with headers under ``export``, then read back and return the order lines.

    ``compression`` defaults to gzip and accepts 'none' or any other Spark codec.
    """
    feeds = read_raw_tables(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    return store_clean_layer(
        feeds, warehouse, "csv", layer="export", csv_compression=compression
    ).orders
