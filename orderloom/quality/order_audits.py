"""Audits that explain data quality issues in order lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    inline,
    lit,
    min_by,
    struct,
    when,
)

from orderloom.cleaning.customers import parse_snapshots
from orderloom.cleaning.faults import (
    CANCELLED,
    SALE_STATUSES,
    flag_and_join_products,
    flag_distinct_rows,
)
from orderloom.cleaning.orders import (
    LINE_COLUMNS,
    standardize_dated_rows,
    standardize_rows,
)
from orderloom.functions.dates import month_start
from orderloom.functions.money import total_usd
from orderloom.metrics.standard import count_raw_rows
from orderloom.operators.joins import lookup
from orderloom.sources.scratch import materialize

# A reject rate above this threshold triggers an alert.
DEFAULT_ALERT_SHARE = 0.1


def find_early_orders(lines: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Find customers with normalized order lines dated before their latest snapshot.

    Most are harmless, since a snapshot date is not a sign-up date. Lines before the first snapshot indicate a problem.
    """
    snapshots = parse_snapshots(raw_customers).groupBy("cust_id")
    snapshot_dates = snapshots.agg(
        F.max("created_at").alias("created_at"),
        F.min("created_at").alias("first_snapshot"),
    )
    early_lines = lookup(lines, snapshot_dates, "cust_id").where(
        col("order_date") < col("created_at")
    )
    return early_lines.groupBy("cust_id", "created_at", "first_snapshot").agg(
        F.min("order_ts").alias("first_order_ts"),
        count("*").alias("early_lines"),
        count_if(col("order_date") < col("first_snapshot")).alias(
            "lines_before_first_snapshot"
        ),
    )


def find_orphan_keys(
    raw_orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Find customer and product ids referenced by order lines but missing from the master feeds.

    Orphan rows are selected first, so only those need to be parsed and standardized.
    """
    flag_by_key = {"cust_id": "unknown_customer", "prod_id": "unknown_product"}
    flagged = flag_distinct_rows(
        raw_orders, customers, products, "order_id", "order_date"
    )
    orphans = (
        standardize_dated_rows(flagged.where(" OR ".join(flag_by_key.values())))
        .select(*LINE_COLUMNS, *flag_by_key.values())
        .distinct()
    )
    key_structs = [
        struct(
            lit(key).alias("key_name"),
            col(key).alias("key_value"),
            col(flag).alias("is_unknown"),
        )
        for key, flag in flag_by_key.items()
    ]
    orphan_refs = orphans.select(
        "order_id", "order_date", inline(array(*key_structs))
    ).where("is_unknown")
    return orphan_refs.groupBy("key_name", "key_value").agg(
        count("*").alias("line_count"),
        count_distinct("order_id").alias("order_count"),
        F.min("order_date").alias("first_seen"),
        F.max("order_date").alias("last_seen"),
    )


def find_hidden_duplicates(raw_orders: DataFrame) -> DataFrame:
    """Find duplicate lines that differ only in raw formatting, which the raw duplicate report misses."""
    grouped_lines = standardize_dated_rows(count_raw_rows(raw_orders)).groupBy(
        *LINE_COLUMNS
    )
    return grouped_lines.agg(
        F.sum("times_seen").alias("raw_rows"), count("*").alias("spellings")
    ).where("spellings > 1")


def inconsistent_orders(lines: DataFrame) -> DataFrame:
    """Find orders whose normalized lines conflict on customer, timestamp or status, or repeat a product.

    Null counts as a distinct customer, timestamp or status.
    """
    check_cols = ["cust_id", "order_ts", "status", "prod_id"]
    value_counts = (
        lines.where(col("order_id").isNotNull())
        .groupingSets(
            [["order_id", column] for column in check_cols], "order_id", *check_cols
        )
        .agg(
            count("*").alias("lines"),
            *[(grouping(column) == 0).alias(f"is_{column}") for column in check_cols],
        )
    )
    order_stats = value_counts.groupBy("order_id").agg(
        F.sum(when(col("is_status"), col("lines"))).alias("line_count"),
        count_if("is_cust_id").alias("customer_count"),
        count_if("is_order_ts").alias("time_count"),
        count_if("is_status").alias("status_count"),
        count_if(col("prod_id").isNotNull() & (col("lines") > 1)).alias(
            "repeated_products"
        ),
    )
    return order_stats.where(
        "greatest(customer_count, time_count, status_count) > 1 OR repeated_products > 0"
    )


def repeated_product_keys(
    raw_orders: DataFrame, raw_products: DataFrame, products: DataFrame
) -> DataFrame:
    """Find product ids with multiple clean rows and count the extra fact lines caused by join fan-out.

    ``raw_rows`` is 1 when the cause is a duplicate category rather than the price list.
    """
    duplicate_keys = (
        products.where(col("prod_id").isNotNull())
        .groupBy("prod_id")
        .agg(
            count("*").alias("clean_rows"),
            count_distinct(struct("price", "currency")).alias("price_count"),
        )
        .where("clean_rows > 1")
    )
    duplicate_keys = materialize(duplicate_keys, "repeated-products")
    lines = standardize_dated_rows(
        lookup(raw_orders, duplicate_keys.select("prod_id"), "prod_id", "left_semi")
    ).distinct()
    product_stats = (
        duplicate_keys.join(
            raw_products.groupBy("prod_id").agg(count("*").alias("raw_rows")), "prod_id"
        )
        .join(
            lines.groupBy("prod_id").agg(count("*").alias("order_lines")),
            "prod_id",
            "left",
        )
        .fillna({"order_lines": 0})
    )
    extra_lines = (col("order_lines") * (col("clean_rows") - 1)).alias(
        "extra_fact_lines"
    )
    return product_stats.select(
        "prod_id", "raw_rows", "clean_rows", "price_count", "order_lines", extra_lines
    )


def reconcile_order_lines(
    raw_orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Reconcile monthly raw row counts with the five line categories of the fact table.

    ``raw_rows - duplicates_removed + rows_added = fact_lines``. Undated rows are grouped under a null month.
    """
    line_counts = (
        standardize_rows(raw_orders)
        .groupBy(*LINE_COLUMNS)
        .agg(count("*").alias("copies"))
    )
    lines = flag_and_join_products(
        line_counts,
        customers,
        products.groupBy("prod_id").agg(count("*").alias("listings")),
    )
    fan_out = coalesce("listings", lit(1))
    is_fault_free = ~col("is_faulty")
    status = col("status")
    line_categories = {
        "faulty_lines": col("is_faulty"),
        "valid_sales": col("is_valid_sale"),
        "cancelled_lines": is_fault_free & (status == CANCELLED),
        "no_status_lines": is_fault_free & status.isNull(),
        "activity_only_lines": is_fault_free
        & ~col("is_valid_sale")
        & (status != CANCELLED),
    }

    def sum_dated_rows(value: Column) -> Column:
        return coalesce(F.sum(when(col("order_ts").isNotNull(), value)), lit(0))

    return lines.groupBy(month_start("order_date").alias("month")).agg(
        F.sum("copies").alias("raw_rows"),
        sum_dated_rows(col("copies") - 1).alias("duplicates_removed"),
        sum_dated_rows(fan_out - 1).alias("rows_added"),
        sum_dated_rows(fan_out).alias("fact_lines"),
        *[
            sum_dated_rows(when(condition, fan_out)).alias(name)
            for name, condition in line_categories.items()
        ],
    )


def daily_reject_rates(
    flagged: DataFrame, alert_threshold: float = DEFAULT_ALERT_SHARE
) -> DataFrame:
    """Compute the reject rate and most common fault per order date, flagging rates above ``alert_threshold``."""
    reason_counts = flagged.groupBy("order_date", "fault_reason").count()
    is_faulty = col("fault_reason").isNotNull()
    line_count = F.sum("count")
    faulty_count = F.sum(when(is_faulty, col("count")).otherwise(0))
    return reason_counts.groupBy("order_date").agg(
        line_count.alias("line_count"),
        faulty_count.alias("faulty_lines"),
        (faulty_count / line_count).alias("reject_rate"),
        (faulty_count / line_count > alert_threshold).alias("alert"),
        min_by(
            "fault_reason", when(is_faulty, struct(-col("count"), "fault_reason"))
        ).alias("top_reason"),
    )


def summarize_excluded_revenue(fact: DataFrame) -> DataFrame:
    """Summarize paid or shipped lines excluded from revenue by month and reason, to show the costliest data issues.

    The reason is the line's fault, falling back to 'no price' or 'no rate'. ``value_usd`` sums the positive amounts
    that could be computed, and ``unvalued_lines`` counts the lines without one.
    """
    unpriced_reason = when(col("unit_price_local").isNull(), "no price").when(
        col("rate_to_usd").isNull(), "no rate"
    )
    sales = fact.where(col("status").isin(*SALE_STATUSES)).withColumn(
        "reason", coalesce("fault_reason", unpriced_reason)
    )
    has_value = col("revenue_usd") > 0
    return (
        sales.where(col("reason").isNotNull())
        .groupBy(month_start("date_key").alias("month"), "reason")
        .agg(
            count("*").alias("line_count"),
            (count("*") - count_if(has_value)).alias("unvalued_lines"),
            total_usd("revenue_usd", has_value).alias("value_usd"),
        )
    )
