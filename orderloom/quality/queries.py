"""Data quality reports on the raw Parquet tables in ``data_dir``. Persisted results go under ``<out_dir>/quality``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderloom.cleaning.layer import clean_feeds
from orderloom.cleaning.orders import (
    standardize_dated_rows,
    normalize_order_lines,
    standardize_text,
)
from orderloom.cleaning.queries import clean_products, flag_order_faults
from orderloom.cleaning.rates import clean_rates
from orderloom.model.star import StarSchema
from orderloom.model.views import ModelViews
from orderloom.operators.layout import KeyLayout
from orderloom.quality import order_audits, rate_audits, resubmissions
from orderloom.quality.order_audits import DEFAULT_ALERT_SHARE
from orderloom.sources.tables import read_raw_tables, read_table
from orderloom.sources.warehouse import Warehouse


def early_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with orders dated before their customer record."""
    feeds = read_raw_tables(spark, data_dir)
    return order_audits.find_early_orders(
        normalize_order_lines(feeds.orders), feeds.customers
    )


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer and product ids referenced by orders but missing from the master feeds."""
    feeds = read_raw_tables(spark, data_dir)
    return order_audits.find_orphan_keys(feeds.orders, feeds.customers, feeds.products)


def hidden_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order lines that are duplicates only after normalization."""
    return order_audits.find_hidden_duplicates(
        read_table(spark, data_dir, "raw_orders")
    )


def match_resubmitted_orders(
    spark: SparkSession,
    data_dir: str,
    within_minutes: int = 60,
    routine_chance: float = 0.001,
) -> DataFrame:
    """Find orders likely submitted twice under different ids, flagging those that look like routine repeat orders."""
    raw_orders = read_table(spark, data_dir, "raw_orders")
    order_layout = KeyLayout.of(standardize_text(raw_orders), "order_id")
    return resubmissions.match_resubmitted_orders(
        standardize_dated_rows(raw_orders), within_minutes, routine_chance, order_layout
    )


def inconsistent_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with conflicting lines or a repeated product."""
    raw_orders = read_table(spark, data_dir, "raw_orders")
    # Co-locate each order's lines so partial aggregation combines matching values before the next shuffle.
    order_layout = KeyLayout.of(standardize_text(raw_orders), "order_id")
    return order_audits.inconsistent_orders(
        normalize_order_lines(raw_orders, layout=order_layout)
    )


def repeated_product_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products whose duplicate lookup rows cause join fan-out."""
    feeds = read_raw_tables(spark, data_dir)
    return order_audits.repeated_product_keys(
        feeds.orders, feeds.products, clean_products(spark, data_dir)
    )


def reconcile_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw order row counts with fact line counts by month."""
    feeds = read_raw_tables(spark, data_dir)
    return order_audits.reconcile_order_lines(
        feeds.orders, feeds.customers, clean_products(spark, data_dir)
    )


def excluded_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize paid or shipped lines excluded from revenue due to data issues, by month and reason."""
    return order_audits.summarize_excluded_revenue(
        ModelViews.open(spark, data_dir).priced_lines
    )


def reject_rate_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    alert_threshold: float = DEFAULT_ALERT_SHARE,
) -> DataFrame:
    """Write and return daily reject rates. Days above the threshold are also written to ``reject_rate_alerts``."""
    warehouse = Warehouse(spark, out_dir)
    reject_rates = order_audits.daily_reject_rates(
        flag_order_faults(spark, data_dir), alert_threshold
    )
    stored_rates = warehouse.write("quality", "daily_reject_rates", reject_rates)
    warehouse.write("quality", "reject_rate_alerts", stored_rates.where("alert"))
    return stored_rates


def rate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates with conflicting exchange rates for the same currency."""
    return rate_audits.find_rate_conflicts(read_table(spark, data_dir, "raw_rates"))


def rate_jumps(
    spark: SparkSession, data_dir: str, max_change: float = 0.02
) -> DataFrame:
    """Find rates with an anomalous change from the currency's previous rate."""
    return rate_audits.find_rate_jumps(
        clean_rates(read_table(spark, data_dir, "raw_rates")), max_change
    )


def daily_rates_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forward-filled daily rate for each currency."""
    return rate_audits.forward_fill_daily_rates(
        clean_rates(read_table(spark, data_dir, "raw_rates"))
    )


def rate_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order lines with a same-day, forward-filled or missing rate, per currency and month."""
    feeds = read_raw_tables(spark, data_dir)
    lines = normalize_order_lines(feeds.orders)
    return rate_audits.rate_coverage(
        lines, clean_products(spark, data_dir), clean_rates(feeds.rates)
    )
