"""Fulfilment and late-arriving data reports from the order line change feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
)

from orderloom.cleaning.faults import ORDER_STATUSES
from orderloom.cleaning.orders import LINE_KEY, standardize_rows, standardize_text
from orderloom.functions.dates import seconds_between
from orderloom.operators.timelines import with_previous

EVENT_COLUMNS = (*LINE_KEY, "status", "changed_at")


def extract_status_events(deliveries: DataFrame) -> DataFrame:
    """Extract status events as ``EVENT_COLUMNS``, dropping rows with nulls and keeping duplicates."""
    return standardize_text(deliveries).select(*EVENT_COLUMNS).dropna()


def order_status_transitions(deliveries: DataFrame) -> DataFrame:
    """Compute the count and duration of direct status transitions of order lines.

    Redelivered events are deduplicated. Timestamp ties are broken by the status order in ``ORDER_STATUSES``.
    """
    position = array_position(lit(list(ORDER_STATUSES)), col("status"))
    events = extract_status_events(deliveries).distinct()
    events = events.withColumn(
        "step", when(position > 0, position).otherwise(len(ORDER_STATUSES) + 1)
    )
    sort_cols = ["changed_at", "step", "status"]
    duration_seconds = seconds_between("before.changed_at", "changed_at")
    return (
        with_previous(
            events, LINE_KEY, sort_cols, struct("status", "changed_at"), "before"
        )
        .where(col("before.status") != col("status"))
        .groupBy(
            col("before.status").alias("from_status"), col("status").alias("to_status")
        )
        .agg(
            count("*").alias("move_count"),
            (F.sum(duration_seconds).cast("double") / count("*")).alias("mean_seconds"),
            F.max(duration_seconds).cast("double").alias("max_seconds"),
        )
    )


def delivery_lateness(deliveries: DataFrame, late_hours: int = 24) -> DataFrame:
    """Summarize late-arriving rows and the order dates affected, per delivery date."""
    return (
        standardize_rows(deliveries)
        .groupBy(col("delivered_at").cast("date").alias("delivery_date"))
        .agg(
            count("*").alias("row_count"),
            count_if(
                seconds_between("changed_at", "delivered_at") > late_hours * 3600
            ).alias("late_rows"),
            count_if(col("order_date").isNull()).alias("undated_rows"),
            count_distinct("order_date").alias("order_days"),
            F.min("order_date").alias("oldest_order_date"),
        )
    )
