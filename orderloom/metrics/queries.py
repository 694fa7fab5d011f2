"""Compute the standard metrics directly from the raw Parquet tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderloom.metrics import standard
from orderloom.metrics.standard import DEFAULT_CATEGORY_GROUP, DEFAULT_TOP_K
from orderloom.model.views import ModelViews
from orderloom.sources.tables import read_table


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct customers who placed an order, per day and region."""
    model = ModelViews.open(spark, data_dir)
    return standard.daily_active_users(
        model.flagged_by("order_date"), model.dim_customer, model.customer_layout
    )


def category_revenue(
    spark: SparkSession, data_dir: str, group: str = DEFAULT_CATEGORY_GROUP
) -> DataFrame:
    """Aggregate orders, units and revenue per category within one category group."""
    model = ModelViews.open(spark, data_dir)
    filtered_model = model.of_products(
        model.dim_product.where(col("category_group") == group)
    )
    return standard.category_revenue(
        filtered_model.priced_lines, model.dim_product, group
    )


def top_products(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top ``k`` products by revenue from valid sales."""
    model = ModelViews.open(spark, data_dir)
    return standard.top_products(model.priced_lines, model.dim_product, k)


def top_products_by_region(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top ``k`` products in each customer region, including ties."""
    model = ModelViews.open(spark, data_dir)
    return standard.top_products_by_region(
        model.priced_lines, model.dim_customer, model.dim_product, k
    )


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's order count and revenue from valid sales."""
    model = ModelViews.open(spark, data_dir)
    return standard.customer_lifetime_value(model.priced_lines, model.dim_customer)


def duplicate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows that are duplicated in the raw order feed."""
    return standard.duplicate_orders(read_table(spark, data_dir, "raw_orders"))


def faulty_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return faulty or cancelled order lines with their fault reason."""
    return standard.faulty_transactions(
        ModelViews.open(spark, data_dir).fact_order_line
    )
