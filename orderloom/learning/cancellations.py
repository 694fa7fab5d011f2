"""Order cancellation prediction from time of day, customer type and cancellation history."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    floor,
    hour,
    lit,
    log,
    when,
)

from orderloom.cleaning.faults import CANCELLED
from orderloom.functions.dates import month_start
from orderloom.learning import linear
from orderloom.operators.joins import lookup
from orderloom.sources.scratch import materialize

_HISTORY_KEYS = ("cust_id", "customer_type")
_HOURS_PER_BUCKET = 3
# Smoothing prior: pseudo-counts of one cancelled and ten non-cancelled orders.
_PRIOR_CANCELLED, _PRIOR_KEPT = 1, 10


def _with_cancellation_log_odds(
    orders: DataFrame, history: DataFrame, key: str
) -> DataFrame:
    """Add the smoothed cancellation log odds and order count per ``key``, using earlier periods only."""
    period_counts = history.groupBy(key, "period").agg(
        count_if("cancelled").alias("lost"), count("*").alias("placed")
    )
    history_window = (
        Window.partitionBy(key)
        .orderBy("period")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cancelled_count, order_count = (
        coalesce(F.sum(name).over(history_window), lit(0))
        for name in ("lost", "placed")
    )
    log_odds = log(
        (cancelled_count + _PRIOR_CANCELLED)
        / (order_count - cancelled_count + _PRIOR_KEPT)
    )
    history_features = period_counts.select(
        key, "period", log_odds.alias(f"{key}_odds"), order_count.alias(f"{key}_orders")
    )
    return lookup(orders, history_features, [key, "period"], null_safe=True)


def order_examples(
    lines: DataFrame, customers: DataFrame, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Build training (before ``cutoff``) and scoring sets from dated order lines and cleaned customers.

    To prevent target leakage, features use only cancellations from earlier months, and all scoring orders share one
    final period. Neither an order's own status nor that of any scoring order affects its features. Training labels
    use only lines dated before the cutoff.
    """
    is_before_cutoff = col("order_date") < cutoff
    is_cancelled = col("status").eqNullSafe(CANCELLED)
    orders = (
        lines.where(col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.min("order_ts").alias("order_ts"),
            coalesce(
                bool_or(when(is_before_cutoff, is_cancelled)), bool_or(is_cancelled)
            ).alias("cancelled"),
            F.min("cust_id").alias("cust_id"),
        )
    )
    period = when(
        col("order_ts").cast("date") < cutoff, month_start("order_ts")
    ).otherwise(cutoff)
    orders = lookup(
        orders.withColumn("period", period),
        customers.select("cust_id", "customer_type"),
        "cust_id",
    )
    examples = history = materialize(orders, "orders")
    for key in _HISTORY_KEYS:
        examples = _with_cancellation_log_odds(examples, history, key)
    examples = materialize(examples, "order-examples")
    return examples.where(col("period") < cutoff), examples.where(
        col("period") == cutoff
    )


def _cancellation_features() -> list[Column]:
    # Customer type gets less weight as the customer's own order history grows.
    prior_weight = _PRIOR_KEPT / (col("cust_id_orders") + _PRIOR_KEPT)
    hour_bucket = floor(hour("order_ts") / _HOURS_PER_BUCKET)
    return [
        *[col(f"{key}_odds") for key in _HISTORY_KEYS],
        prior_weight,
        prior_weight * col("customer_type_odds"),
        *[hour_bucket == bucket for bucket in range(24 // _HOURS_PER_BUCKET)],
    ]


def train_cancellation(orders: DataFrame, path: str) -> None:
    """Train the cancellation classifier and save it to ``path``."""
    linear.train_classifier(orders, _cancellation_features(), col("cancelled"), path)


def score_cancellation(orders: DataFrame, path: str) -> DataFrame:
    """Return each order's ``cancel_probability`` from the saved model, with the ``cancelled`` label observed so far."""
    scored = linear.with_probability(
        orders, _cancellation_features(), path, "cancel_probability"
    )
    return scored.select("order_id", "order_ts", "cancelled", "cancel_probability")
