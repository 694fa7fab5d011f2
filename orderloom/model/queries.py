"""Build individual model tables from the raw Parquet tables in ``data_dir``.

Each function overwrites its table under ``<out_dir>/model`` and returns the stored table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.cleaning.catalog import clean_categories
from orderloom.model import category_tree
from orderloom.model.history import customer_history
from orderloom.model.views import ModelViews
from orderloom.sources.tables import read_table
from orderloom.sources.warehouse import Warehouse


def dim_customer(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the customer dimension with each customer's current state."""
    return Warehouse(spark, out_dir).write(
        "model", "dim_customer", ModelViews.open(spark, data_dir).dim_customer
    )


def dim_product(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the product dimension with every listing and its category."""
    return Warehouse(spark, out_dir).write(
        "model", "dim_product", ModelViews.open(spark, data_dir).dim_product
    )


def dim_currency_rate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the observed exchange rate for each day and currency."""
    rates = ModelViews.open(spark, data_dir).dim_currency_rate
    return Warehouse(spark, out_dir).write("model", "dim_currency_rate", rates)


def dim_date(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the date dimension, spanning the first to the last order date."""
    return Warehouse(spark, out_dir).write(
        "model", "dim_date", ModelViews.open(spark, data_dir).dim_date
    )


def fact_order_line(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the fact table of priced order lines, with consecutive ids in timestamp order."""
    fact = ModelViews.open(spark, data_dir).fact_order_line
    return Warehouse(spark, out_dir).write("model", "fact_order_line", fact)


def customer_history_scd2(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every version of every customer with its validity range."""
    history = customer_history(read_table(spark, data_dir, "raw_customers"))
    return Warehouse(spark, out_dir).write("model", "customer_history", history)


def category_ancestors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the closure table of categories and their ancestors."""
    ancestors = category_tree.category_ancestors(
        clean_categories(read_table(spark, data_dir, "raw_categories"))
    )
    return Warehouse(spark, out_dir).write("model", "category_ancestors", ancestors)
