"""Entry points that compute each report directly from the raw Parquet tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.cleaning.queries import clean_products, flag_order_faults
from orderloom.cleaning.rates import clean_rates
from orderloom.metrics.queries import customer_lifetime_value
from orderloom.model.category_tree import category_ancestors
from orderloom.model.history import customer_history
from orderloom.model.views import ModelViews
from orderloom.reports import backlog, change_feed, customers, products, revenue
from orderloom.sources.tables import read_raw_tables, read_table


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line counts, units and revenue per order."""
    return revenue.order_totals(ModelViews.open(spark, data_dir).priced_lines)


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, orders and buyers by year, region and category group, with all subtotals."""
    model = ModelViews.open(spark, data_dir)
    return revenue.revenue_cube(
        model.priced_lines, model.dim_customer, model.dim_product
    )


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily revenue per region, with a seven-day moving average and a year-to-date total."""
    model = ModelViews.open(spark, data_dir)
    return revenue.daily_revenue_trend(
        model.priced_lines, model.dim_customer, model.dim_date
    )


def category_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue per category group, with month-over-month and year-over-year ratios."""
    model = ModelViews.open(spark, data_dir)
    return revenue.category_growth(model.priced_lines, model.dim_product)


def status_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the value of valid lines by month and customer type, pivoted by status."""
    model = ModelViews.open(spark, data_dir)
    return revenue.status_pivot(model.priced_lines, model.dim_customer)


def constant_currency_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue restated at prior-year exchange rates."""
    model = ModelViews.open(spark, data_dir)
    return revenue.constant_currency_revenue(
        model.priced_lines, model.dim_currency_rate
    )


def revenue_by_region_at_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly revenue by the customer's region as of the order date and their current region."""
    model = ModelViews.open(spark, data_dir)
    return revenue.revenue_by_region_at_order(
        model.priced_lines, model.dim_customer, model.customer_history
    )


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact daily, weekly and monthly active customer counts per region and day."""
    model = ModelViews.open(spark, data_dir)
    lines = model.flagged_by("order_date")
    return customers.rolling_active_users(
        lines, model.dim_customer, model.dim_date, layout=model.customer_layout
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly buyer retention for each first-purchase cohort."""
    return customers.cohort_retention(
        ModelViews.open(spark, data_dir).flagged_by("order_date")
    )


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's recency, frequency and monetary (RFM) scores."""
    return customers.customer_rfm(ModelViews.open(spark, data_dir).priced_lines)


def lifetime_value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of lifetime value by customer status and type."""
    return customers.lifetime_value_distribution(
        customer_lifetime_value(spark, data_dir)
    )


def lifetime_value_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's lifetime value by their active status as of the order date."""
    model = ModelViews.open(spark, data_dir)
    return customers.lifetime_value_by_status(
        model.priced_lines, model.customer_history
    )


def customer_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly counts of new, deactivated, reactivated and month-end active customers."""
    return customers.customer_status_changes(
        customer_history(read_table(spark, data_dir, "raw_customers"))
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products ranked by revenue, with ABC classes based on cumulative share."""
    return products.product_abc_classes(ModelViews.open(spark, data_dir).priced_lines)


def category_tree_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid revenue rolled up to every level of the category tree."""
    model = ModelViews.open(spark, data_dir)
    return products.category_tree_revenue(
        model.priced_lines, model.dim_product, category_ancestors(model.categories)
    )


def quantity_outliers(
    spark: SparkSession, data_dir: str, deviations: float = 50.0
) -> DataFrame:
    """Return valid lines whose quantity is far above the product's median."""
    return products.quantity_outliers(flag_order_faults(spark, data_dir), deviations)


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and duration of order line status transitions."""
    return change_feed.order_status_transitions(
        read_table(spark, data_dir, "order_deliveries")
    )


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a summary of late-arriving rows and the order dates affected, per delivery date."""
    return change_feed.delivery_lateness(
        read_table(spark, data_dir, "order_deliveries")
    )


def open_order_backlog(
    spark: SparkSession, data_dir: str, overdue_days: int = 7
) -> DataFrame:
    """Return the daily backlog of lines awaiting payment or shipment, with its value and overdue count."""
    deliveries = read_table(spark, data_dir, "order_deliveries")
    feeds = read_raw_tables(spark, data_dir)
    products = clean_products(spark, data_dir)
    rates = clean_rates(feeds.rates)
    return backlog.open_order_backlog(
        deliveries, feeds.customers, products, rates, overdue_days
    )
