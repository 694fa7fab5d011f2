"""Detect orders that pass validation but are outliers against their customer's baseline.

Each measure is compared with the customer's other orders on a log scale. The baseline is leave-one-out, so an
outlier cannot mask itself. For customers with few orders, the mean and variance shrink towards population estimates,
so a first order is still scored, but more leniently. All statistics derive from sums, allowing map-side aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    greatest,
    lit,
    log,
    sqrt,
    struct,
    try_divide,
    var_pop,
)

from orderloom.cleaning.faults import filter_valid_lines
from orderloom.functions.money import exact_sum
from orderloom.operators.joins import lookup
from orderloom.sources.scratch import materialize

_ORDER_MEASURES = ("value_usd", "largest_quantity", "line_count")
_DAY_MEASURE = "orders_that_day"

# Weight of the pooled variance prior, as an equivalent number of the customer's own orders.
_PRIOR_ORDER_COUNT = 8
# Variance floor: even if a customer's orders are identical, a score of 4.5 requires about ten times the baseline.
_MIN_VARIANCE = 0.25


def _deviation_from_baseline(measure: str, population: Row) -> Column:
    """Score how far a row's ``measure`` is above the mean estimated from the customer's other rows."""
    log_value = log(measure)
    sums = col(f"{measure}_sums")
    n_others = greatest(sums["n"] - 1, lit(0))
    total = sums["total"] - log_value
    sum_squares = sums["squares"] - log_value**2
    within_var = max(population.within or 0, _MIN_VARIANCE)
    prior_weight = within_var / max(population.between or 0, _MIN_VARIANCE)

    mean = (total + prior_weight * (population.mean or 0)) / (n_others + prior_weight)
    sse = greatest(sum_squares - try_divide(total**2, n_others), lit(0.0))
    variance = (sse + _PRIOR_ORDER_COUNT * within_var) / (
        greatest(n_others - 1, lit(0)) + _PRIOR_ORDER_COUNT
    )
    stddev = sqrt(
        greatest(variance, lit(_MIN_VARIANCE)) * (1 + 1 / (n_others + prior_weight))
    )
    return struct(
        ((log_value - mean) / stddev).alias("score"),
        lit(measure).alias("measure"),
        col(measure).cast("double").alias("observed"),
        exp(mean).alias("usual"),
    )


def _compare_with_baseline(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Replace each measure with a struct comparing it to the customer's baseline. Non-positive values score null."""

    def aggregate_sums(value: Column) -> Column:
        return struct(
            count(value).alias("n"),
            F.sum(value).alias("total"),
            F.sum(value**2).alias("squares"),
        )

    def estimate_prior(sums: Column) -> Column:
        mean = try_divide(sums["total"], sums["n"])
        within_var = try_divide(
            F.sum(sums["squares"] - sums["total"] * mean),
            F.sum(greatest(sums["n"] - 1, lit(0))),
        )
        return struct(
            avg(mean).alias("mean"),
            var_pop(mean).alias("between"),
            within_var.alias("within"),
        )

    customer_sums = df.groupBy("customer_id").agg(
        *[aggregate_sums(log(name)).alias(f"{name}_sums") for name in measures]
    )
    customer_sums = materialize(customer_sums, "customer-habits")
    priors = customer_sums.agg(
        *[estimate_prior(col(f"{name}_sums")).alias(name) for name in measures]
    ).first()
    comparisons = {
        name: _deviation_from_baseline(name, priors[name]) for name in measures
    }
    return (
        lookup(df, customer_sums, "customer_id")
        .withColumns(comparisons)
        .select(*df.columns)
    )


def detect_unusual_orders(order_lines: DataFrame, min_score: float = 4.5) -> DataFrame:
    """Return orders at least ``min_score`` standard deviations above their customer's baseline, using valid lines only.

    The measures are order value, largest quantity and line count, which catch data entry errors, and the
    customer's daily order count, which catches account abuse. The result has one row per order and
    customer, with the highest-scoring ``measure``, its ``observed`` and ``usual`` values and the ``score``.
    """
    orders = (
        filter_valid_lines(order_lines)
        .where(col("order_id").isNotNull())
        .groupBy("order_id", "customer_id")
        .agg(
            F.min("order_ts").alias("order_ts"),
            F.min("date_key").alias("date_key"),
            exact_sum("revenue_usd").cast("double").alias("value_usd"),
            F.max("quantity").alias("largest_quantity"),
            count("*").alias("line_count"),
        )
    )
    orders = materialize(orders, "orders")
    day_keys = ["customer_id", "date_key"]
    daily_scores = _compare_with_baseline(
        orders.groupBy(*day_keys).agg(count("*").alias(_DAY_MEASURE)), [_DAY_MEASURE]
    )
    bursts = materialize(
        daily_scores.where(col(_DAY_MEASURE)["score"] >= min_score), "bursts"
    )
    scored = lookup(_compare_with_baseline(orders, _ORDER_MEASURES), bursts, day_keys)
    with_max_score = scored.withColumn(
        "worst", greatest(*_ORDER_MEASURES, _DAY_MEASURE)
    )
    return with_max_score.where(col("worst.score") >= min_score).select(
        "order_id",
        "customer_id",
        "order_ts",
        "worst.measure",
        "worst.observed",
        "worst.usual",
        "worst.score",
    )
