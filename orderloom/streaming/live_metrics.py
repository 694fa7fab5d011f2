"""Streaming metrics for active users, revenue and reject rates.

Spark disables adaptive query execution (AQE) in stateful queries. Streaming state is therefore used only for
deduplication, and the customer and product joins run in the batch callbacks, where AQE can still handle skewed
keys. See ``write_stream_to_store`` for ``every``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when, window
from pyspark.sql.streaming import StreamingQuery

from orderloom.cleaning.faults import (
    SALE_STATUSES,
    activity,
    flag_distinct_rows,
    flag_faults,
    valid_sales,
)
from orderloom.cleaning.orders import (
    LINE_COLUMNS,
    standardize_dated_rows,
    price_lines,
    standardize_rows,
)
from orderloom.functions.dates import hour_start, month_start
from orderloom.functions.money import exact_sum
from orderloom.operators.joins import lookup
from orderloom.quality.order_audits import DEFAULT_ALERT_SHARE
from orderloom.sources.scratch import materialize
from orderloom.sources.store import TableStore, Transaction, collect_distinct_dates
from orderloom.streaming.runner import add_to_totals, first_seen, write_stream_to_store

ACTIVITY = "activity"
ACTIVE_USERS = "daily_active_users"
HOURLY_REVENUE = "hourly_revenue"
REJECT_COUNTS = "reject_counts"
REJECT_ALERTS = "reject_alerts"


def count_active_users(
    raw_orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    store: TableStore,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain exact distinct customer counts per order date and region, using the cleaned ``customers``.

    Daily customer activity is partitioned by month and committed atomically with the counts. Each micro-batch
    looks up only the dates it contains.
    """
    group_keys = ["order_date", "region"]
    activity_keys = ["order_date", "cust_id"]

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        batch_df = materialize(batch_df, "batch", store.spark)
        active = (
            activity(flag_distinct_rows(batch_df, customers, products, "order_date"))
            .select(*activity_keys)
            .distinct()
        )
        new_activity = materialize(active, "activity", store.spark)
        if ACTIVITY in txn:
            dates = collect_distinct_dates(new_activity, "order_date")
            existing = txn.read(ACTIVITY, {day.replace(day=1) for day in dates}).where(
                col("order_date").isin(dates)
            )
            new_activity = materialize(
                new_activity.join(existing, activity_keys, "left_anti"), "newcomers"
            )
        txn.append(
            ACTIVITY,
            new_activity.withColumn("month", month_start("order_date")),
            partition_by="month",
        )
        enriched = lookup(
            new_activity, customers.select("cust_id", "region"), "cust_id"
        )
        add_to_totals(
            txn,
            ACTIVE_USERS,
            group_keys,
            enriched.groupBy(*group_keys).agg(count("*").alias("daily_active_users")),
        )

    orders = standardize_dated_rows(raw_orders).select(
        "order_date", "cust_id", "prod_id", "quantity", "status"
    )
    return write_stream_to_store(orders, store, process_batch, every)


def aggregate_hourly_revenue(
    raw_orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    rates: DataFrame,
    store: TableStore,
    every: str | None = None,
) -> StreamingQuery:
    """Price new valid sales using the cleaned products and rates, and update the totals per order hour and currency."""

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        sales = valid_sales(
            price_lines(
                materialize(batch_df, "new-lines", store.spark),
                customers,
                products,
                rates,
            )
        )
        increments = sales.groupBy(
            hour_start("order_ts").alias("hour_start"), "currency"
        ).agg(
            count("*").alias("line_count"),
            count_if(col("revenue_usd").isNull()).alias("unpriced_lines"),
            F.sum("quantity").alias("units"),
            coalesce(exact_sum("revenue_usd"), lit(0)).alias("revenue_usd"),
        )
        add_to_totals(txn, HOURLY_REVENUE, ["hour_start", "currency"], increments)

    candidates = (
        standardize_dated_rows(raw_orders)
        .where(col("status").isin(*SALE_STATUSES))
        .select(*LINE_COLUMNS)
    )
    return write_stream_to_store(first_seen(candidates), store, process_batch, every)


def read_hourly_revenue(store: TableStore) -> DataFrame:
    """Read the current hourly totals. Revenue is stored as an exact decimal and returned as a double."""
    return store.read(HOURLY_REVENUE).withColumn(
        "revenue_usd", col("revenue_usd").cast("double")
    )


def with_reject_rate(
    counts: DataFrame, alert_threshold: float = DEFAULT_ALERT_SHARE
) -> DataFrame:
    """Add each window's ``reject_rate`` and an ``alert`` flag that is true when it exceeds ``alert_threshold``."""
    reject_rate = col("rejected_rows") / col("row_count")
    return counts.withColumns(
        {"reject_rate": reject_rate, "alert": reject_rate > alert_threshold}
    )


def monitor_reject_rate(
    deliveries: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    store: TableStore,
    alert_threshold: float = DEFAULT_ALERT_SHARE,
    every: str | None = None,
) -> StreamingQuery:
    """Count undated and faulty deliveries in 24-hour windows that slide every 6 hours, and record alerts.

    A window alerts when its reject rate exceeds ``alert_threshold``. Late rows still count and can clear an alert.
    """

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        flagged = flag_faults(
            batch_df.groupBy(*batch_df.columns).count(), customers, products
        )
        is_rejected = col("order_ts").isNull() | col("is_faulty")
        counts = flagged.groupBy(window("delivered_at", "24 hours", "6 hours")).agg(
            F.sum("count").alias("row_count"),
            F.sum(when(is_rejected, col("count")).otherwise(0)).alias("rejected_rows"),
        )
        increments = counts.select(
            col("window.start").alias("window_start"), "row_count", "rejected_rows"
        )
        add_to_totals(txn, REJECT_COUNTS, ["window_start"], increments)
        txn.overwrite(
            REJECT_ALERTS,
            with_reject_rate(txn.read(REJECT_COUNTS), alert_threshold).where("alert"),
        )

    records = standardize_rows(deliveries).select(
        "delivered_at", "order_ts", "cust_id", "prod_id", "quantity", "status"
    )
    return write_stream_to_store(records, store, process_batch, every)
