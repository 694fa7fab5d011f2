"""The seven standard metrics, computed from the star schema tables.

Joins to ``dim_product`` match every listing of a product, so a product that is listed twice is counted twice.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    desc,
    desc_nulls_last,
    when,
)

from orderloom.cleaning.faults import activity, filter_exception_lines, valid_sales
from orderloom.functions.money import exact_sum, round_to_cents
from orderloom.functions.text import empty_to_null
from orderloom.model.star import StarSchema
from orderloom.operators.candidates import split_by_bloom_filter
from orderloom.operators.joins import lookup
from orderloom.operators.layout import SALT_COLUMN, KeyLayout
from orderloom.rules import DEFAULT_RULES, BusinessRules

DEFAULT_CATEGORY_GROUP = DEFAULT_RULES.category_group
DEFAULT_TOP_K = DEFAULT_RULES.top_k


def with_region(lines: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Add the current region of each line's customer."""
    return lookup(lines, dim_customer.select("customer_id", "region"), "customer_id")


def get_active_customer_days(
    fact: DataFrame, dim_customer: DataFrame, layout: KeyLayout | None = None
) -> DataFrame:
    """Return one row per ``date_key`` and ``customer_id`` with activity, including the customer's ``region``.

    Rows per customer are bounded by the date range, so they stay colocated in one partition of a ``layout`` keyed by
    customer. If no layout is given, one is computed eagerly from the lines.
    """
    customer_activity = activity(fact).select("date_key", "customer_id")
    layout = layout or KeyLayout.of(customer_activity, "customer_id")
    active_days = layout.gather(customer_activity).distinct()
    regions = dim_customer.select("customer_id", "region").repartition(
        layout.partitions, "customer_id"
    )
    return active_days.join(regions, "customer_id", "left").select(
        *active_days.columns, "region"
    )


def daily_active_users(
    fact: DataFrame, dim_customer: DataFrame, layout: KeyLayout | None = None
) -> DataFrame:
    """Count distinct active customers per day and region. Days without activity are omitted."""
    days = get_active_customer_days(fact, dim_customer, layout).groupBy(
        col("date_key").alias("order_date"), "region"
    )
    return days.agg(count("*").alias("daily_active_users")).orderBy(
        "order_date", asc_nulls_last("region")
    )


def category_revenue(
    fact: DataFrame, dim_product: DataFrame, group: str = DEFAULT_CATEGORY_GROUP
) -> DataFrame:
    """Aggregate orders, units and revenue from valid sales per category in ``group``, by descending revenue.

    An order is counted in each of its categories, so ``order_count`` is not additive across rows.
    """
    products = dim_product.select("product_id", "category_group", "category_name")
    products = products.where(col("category_group") == group)
    candidate_sales, _ = split_by_bloom_filter(
        valid_sales(fact), products.select("product_id")
    )
    return (
        lookup(candidate_sales, products, "product_id", "inner")
        .groupBy("category_group", "category_name")
        .agg(
            count_distinct("order_id").alias("order_count"),
            F.sum("quantity").alias("total_quantity"),
            round_to_cents(exact_sum("revenue_usd")).alias("revenue_usd"),
        )
        .orderBy(desc_nulls_last("revenue_usd"), asc_nulls_last("category_name"))
    )


def _sum_sales_by_product(
    sales: DataFrame, dim_product: DataFrame, by: list[str], dim_cols: list[str]
) -> DataFrame:
    """Sum exact revenue as ``total`` per ``by`` group and product, aggregating before joining the wide ``dim_cols``."""
    totals = sales.groupBy(*by, "product_id").agg(
        exact_sum("revenue_usd").alias("total")
    )
    enriched = lookup(totals, dim_product.select("product_id", *dim_cols), "product_id")
    return enriched.groupBy(*by, "product_id", *dim_cols).agg(
        F.sum("total").alias("total")
    )


def top_products(
    fact: DataFrame, dim_product: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return at most ``k`` products with the highest revenue from valid sales, breaking ties by lowest product id."""
    dim_cols = ["product_name", "category_name"]
    totals = _sum_sales_by_product(valid_sales(fact), dim_product, [], dim_cols)
    rounded = totals.select(
        "product_id", *dim_cols, round_to_cents("total").alias("revenue_usd")
    )
    return rounded.orderBy(
        desc_nulls_last("revenue_usd"), "product_id", *map(asc_nulls_last, dim_cols)
    ).limit(k)


def top_products_by_region(
    fact: DataFrame,
    dim_customer: DataFrame,
    dim_product: DataFrame,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return the top ``k`` products per region by unrounded revenue from valid sales, including ties.

    Spark applies the rank limit in each task before the shuffle, so a large region shuffles only its top-ranked rows.
    """
    totals = _sum_sales_by_product(
        with_region(valid_sales(fact), dim_customer),
        dim_product,
        ["region"],
        ["product_name"],
    )
    rank = F.rank().over(Window.partitionBy("region").orderBy(desc_nulls_last("total")))
    top_ranked = totals.withColumn("rank", rank).where(col("rank") <= k)
    return top_ranked.select(
        "region",
        "product_id",
        "product_name",
        round_to_cents("total").alias("revenue_usd"),
        col("rank").cast("long").alias("rank_in_region"),
    ).orderBy(asc_nulls_last("region"), "rank_in_region", "product_id")


def customer_lifetime_value(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Return each customer's order count and revenue from valid sales (zero if none), by descending revenue."""
    totals = (
        valid_sales(fact)
        .groupBy("customer_id")
        .agg(
            count_distinct("order_id").alias("order_count"),
            round_to_cents(exact_sum("revenue_usd")).alias("lifetime_revenue_usd"),
        )
    )
    status = when(col("is_active"), "active").otherwise("inactive")
    customers = dim_customer.select(
        "customer_id", "region", "customer_type", status.alias("customer_status")
    )
    ltv = customers.join(totals, "customer_id", "left").fillna(
        {"order_count": 0, "lifetime_revenue_usd": 0.0}
    )
    return ltv.orderBy(desc("lifetime_revenue_usd"), "customer_id")


def count_raw_rows(raw_orders: DataFrame) -> DataFrame:
    """Count occurrences of each distinct raw order row as ``times_seen``, using exact string comparison."""
    df = raw_orders.withColumns(
        {name: empty_to_null(name) for name in ("order_id", "order_date", "status")}
    )
    df = df.select("order_id", "cust_id", "order_date", "prod_id", "quantity", "status")
    # Partitioning by order id keeps an order's lines adjacent, so their shared values compress well.
    return (
        KeyLayout.of(df, "order_id")
        .counted(df)
        .drop(SALT_COLUMN)
        .withColumnRenamed("count", "times_seen")
    )


def duplicate_orders(raw_orders: DataFrame) -> DataFrame:
    """Return rows that are duplicated in the raw feed before any cleaning, sorted by order id."""
    duplicates = (
        count_raw_rows(raw_orders)
        .where(col("times_seen") > 1)
        .withColumnRenamed("order_date", "order_ts")
    )
    return duplicates.orderBy(asc_nulls_last("order_id"), "order_ts", "prod_id")


def faulty_transactions(fact: DataFrame) -> DataFrame:
    """Return faulty or cancelled lines sorted by timestamp. Lines that are only cancelled have no fault reason."""
    exception_lines = filter_exception_lines(fact).select(
        "order_line_id",
        "order_id",
        "customer_id",
        "product_id",
        "order_ts",
        "status",
        "quantity",
        "fault_reason",
    )
    return exception_lines.orderBy("order_ts", "order_line_id")


def compute_all_metrics(
    model: StarSchema, raw_orders: DataFrame, rules: BusinessRules = DEFAULT_RULES
) -> dict[str, DataFrame]:
    """Return all seven metrics, keyed by name."""
    fact = model.fact_order_line
    customers = model.dim_customer
    products = model.dim_product
    return {
        "daily_active_users": daily_active_users(fact, customers),
        "category_revenue": category_revenue(fact, products, rules.category_group),
        "top_products": top_products(fact, products, rules.top_k),
        "top_products_by_region": top_products_by_region(
            fact, customers, products, rules.top_k
        ),
        "customer_lifetime_value": customer_lifetime_value(fact, customers),
        "duplicate_orders": duplicate_orders(raw_orders),
        "faulty_transactions": faulty_transactions(fact),
    }
