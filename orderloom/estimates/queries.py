"""Approximate queries and samples over the raw Parquet tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.estimates import sampling, sketches
from orderloom.model.views import ModelViews
from orderloom.reports.queries import order_totals
from orderloom.sources.tables import read_raw_tables, read_table
from orderloom.sources.warehouse import Warehouse


def approx_active_users(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write daily sketches under ``<out_dir>/sketches`` and use them to estimate active customers per period."""
    model = ModelViews.open(spark, data_dir)
    daily_sketches = sketches.build_daily_customer_sketches(
        model.flagged_rows, model.dim_customer
    )
    return sketches.estimate_active_users_by_period(
        Warehouse(spark, out_dir).write("sketches", "daily_customers", daily_sketches)
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value per month."""
    return sketches.estimate_order_value_quantiles(order_totals(spark, data_dir))


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, one_in: int = 200
) -> DataFrame:
    """Find heavy-hitter customer and product ids in the raw order feed."""
    return sketches.find_heavy_hitters(
        read_table(spark, data_dir, "raw_orders"), ["cust_id", "prod_id"], one_in
    )


def sample_lines_for_audit(
    spark: SparkSession,
    data_dir: str,
    sound_chance: float = 0.01,
    faulty_chance: float = 0.2,
    seed: int = 0,
) -> DataFrame:
    """Return a reproducible stratified sample of order lines that oversamples faulty lines."""
    feeds = read_raw_tables(spark, data_dir)
    return sampling.draw_audit_sample(
        feeds.orders, feeds.customers, feeds.products, sound_chance, faulty_chance, seed
    )
