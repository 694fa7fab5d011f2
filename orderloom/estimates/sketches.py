"""Distinct counts, quantiles and heavy hitters from sketches that support map-side partial aggregation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    percentile_approx,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    when,
)

from orderloom.cleaning.faults import activity
from orderloom.functions.dates import month_start
from orderloom.metrics.standard import with_region

# A sketch keeps the 2**13 smallest hashes (64 KiB). It is exact up to that many customers, with a standard error of
# 1.1% above that. Unlike HyperLogLog's running estimate, its result is independent of row order.
_SKETCH_LOG_SIZE = 13
_QUANTILES = {"p50_usd": 0.5, "p90_usd": 0.9, "p99_usd": 0.99}


def build_daily_customer_sketches(
    fact: DataFrame, dim_customer: DataFrame
) -> DataFrame:
    """Build a theta ``sketch`` of active customers per day and region. Sketches need no prior deduplication."""
    grouped = with_region(activity(fact), dim_customer).groupBy("date_key", "region")
    return grouped.agg(
        theta_sketch_agg("customer_id", _SKETCH_LOG_SIZE).alias("sketch")
    )


def estimate_active_users_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate monthly, yearly and all-time active customers per region, using only the daily sketches."""
    starts = {
        "month": month_start("date_key"),
        "year": trunc("date_key", "year"),
        "all": lit(None).cast("date"),
    }
    periods = [
        struct(lit(name).alias("period"), start.alias("period_start"))
        for name, start in starts.items()
    ]
    estimate = theta_sketch_estimate(theta_union_agg("sketch", _SKETCH_LOG_SIZE))
    exploded = sketches.select("region", inline(array(*periods)), "sketch")
    return exploded.groupBy("region", "period", "period_start").agg(
        estimate.alias("active_users")
    )


def estimate_order_value_quantiles(
    order_totals: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate the monthly median, 90th and 99th percentile of order value for orders with a valid sale.

    Each estimate is an actual order value, with a relative rank error of at most ``1 / accuracy`` within its month.
    """
    by_month = order_totals.where(col("valid_lines") > 0).groupBy(
        month_start("order_ts").alias("month")
    )
    quantiles = percentile_approx("revenue_usd", list(_QUANTILES.values()), accuracy)
    summary = by_month.agg(count("*").alias("order_count"), quantiles.alias("values"))
    return summary.withColumns(
        {name: col("values")[index] for index, name in enumerate(_QUANTILES)}
    ).drop("values")


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], inverse_support: int = 200
) -> DataFrame:
    """Return ids that account for at least ``1 / inverse_support`` of a column's non-null rows, with their row counts.

    The first scan builds a fixed-size frequent-items sketch per column and the second counts the candidate ids, so
    the long tail of ids is never shuffled.
    """
    # freqItems may return false positives but never false negatives. All nulls share a single counter.
    frequent_items = df.stat.freqItems(
        list(columns), 1 / (2 * inverse_support + 1)
    ).first()
    key_structs = [
        struct(
            lit(name).alias("key_name"),
            when(col(name).isin(candidates), col(name)).alias("key_value"),
            col(name).isNotNull().alias("is_filled"),
        )
        for name, candidates in zip(columns, frequent_items, strict=True)
    ]
    by_key = (
        df.select(inline(array(*key_structs)))
        .where("is_filled")
        .groupBy("key_name", "key_value")
    )
    counts = by_key.agg(count("*").alias("row_estimate"))
    with_totals = counts.withColumn(
        "filled", F.sum("row_estimate").over(Window.partitionBy("key_name"))
    )
    return (
        with_totals.where(inverse_support * col("row_estimate") >= col("filled"))
        .drop("filled")
        .dropna()
    )
