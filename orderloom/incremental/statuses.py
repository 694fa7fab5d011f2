"""Stored sales with the customer's status as of the order date, backfilled when late snapshots change the history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from orderloom.cleaning.faults import valid_sales
from orderloom.functions.dates import month_start
from orderloom.functions.money import as_usd, exact_sum
from orderloom.model.history import with_status_at_order
from orderloom.model.star import shuffle_slim_fact
from orderloom.operators.joins import bitmap_semi_join, lookup
from orderloom.sources.scratch import materialize
from orderloom.sources.store import (
    TableStore,
    collect_distinct_dates,
    rebalance_for_write,
)

SALES = "sales_with_status"

# The columns that determine a sale's customer status.
_CUSTOMER_DAY_KEY = ("customer_id", "date_key")


def store_sales(store: TableStore, fact: DataFrame, history: DataFrame) -> None:
    """Create the table of valid sales with their ``status_at_order``, partitioned by ``month``."""

    def enrich_and_rebalance(sales: DataFrame) -> DataFrame:
        enriched = with_status_at_order(sales, history).withColumn(
            "month", month_start("date_key")
        )
        return rebalance_for_write(enriched.drop("date_key"), "month")

    with store.transaction() as txn:
        txn.create(
            SALES,
            shuffle_slim_fact(valid_sales(fact), enrich_and_rebalance),
            partition_by="month",
            gathered=True,
        )


def backfill_statuses(
    store: TableStore, history: DataFrame, customers: DataFrame
) -> DataFrame:
    """Correct the status on the given customers' stored sales from ``history``, and return a summary of the changes.

    Status is looked up once per customer and date. Only month partitions with an outdated status are rewritten.
    """
    customer_ids = materialize(customers.select("customer_id").distinct(), "customers")
    versions = materialize(
        bitmap_semi_join(history, customer_ids, "customer_id"), "versions"
    )
    sales = bitmap_semi_join(store.read(SALES), customer_ids, "customer_id")
    daily_sales = sales.groupBy(
        *_CUSTOMER_DAY_KEY, "month", col("status_at_order").alias("old_status")
    ).agg(count("*").alias("line_count"), exact_sum("revenue_usd").alias("revenue"))
    recomputed = with_status_at_order(daily_sales, versions).withColumnRenamed(
        "status_at_order", "new_status"
    )
    changes = materialize(
        recomputed.where(col("old_status") != col("new_status")), "moved"
    )

    def apply_status_changes(lines: DataFrame) -> DataFrame:
        joined = lookup(
            lines,
            changes.select(*_CUSTOMER_DAY_KEY, "new_status").distinct(),
            _CUSTOMER_DAY_KEY,
        )
        return joined.withColumn(
            "status_at_order", coalesce("new_status", "status_at_order")
        ).drop("new_status")

    if affected_months := collect_distinct_dates(changes, "month"):
        with store.transaction() as txn:
            txn.revise(
                SALES,
                affected_months,
                changes.select(*_CUSTOMER_DAY_KEY),
                apply_status_changes,
            )
    return changes.groupBy("customer_id", "old_status", "new_status").agg(
        F.sum("line_count").alias("line_count"),
        F.min("date_key").alias("first_order_date"),
        F.max("date_key").alias("last_order_date"),
        as_usd(F.sum("revenue")).alias("revenue_usd"),
    )
