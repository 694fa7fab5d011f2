"""Customer activity, retention and lifetime value reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    inline,
    lag,
    lead,
    least,
    lit,
    months_between,
    posexplode,
    sequence,
    struct,
    when,
)

from orderloom.cleaning.faults import valid_sales
from orderloom.functions.dates import month_start
from orderloom.functions.money import exact_sum, round_to_cents
from orderloom.metrics.standard import get_active_customer_days
from orderloom.model.history import with_status_at_order
from orderloom.operators.joins import lookup
from orderloom.operators.layout import KeyLayout
from orderloom.operators.ordering import exact_percentiles, running_totals
from orderloom.operators.timelines import fill_days
from orderloom.sources.scratch import materialize


def rolling_active_users(
    fact: DataFrame,
    dim_customer: DataFrame,
    dim_date: DataFrame,
    windows: Sequence[int] = (1, 7, 30),
    layout: KeyLayout | None = None,
) -> DataFrame:
    """Compute exact active customer counts per region and day over rolling windows (1, 7 and 30 days by default).

    Each active day emits +1, then -1 when the window expires or the customer is next active. A running sum of these
    deltas gives distinct counts without exploding a row into every window that contains it.
    Each customer's days are sorted within the partitions that ``get_active_customer_days`` produces for ``layout``.
    """
    next_day = lead("date_key").over(
        Window.partitionBy("customer_id").orderBy("date_key")
    )
    activity = get_active_customer_days(fact, dim_customer, layout).withColumn(
        "pause", datediff(next_day, "date_key")
    )
    gap_counts = activity.groupBy(
        "region", "date_key", least("pause", lit(max(windows))).alias("pause")
    ).count()

    def build_delta(days: int, date: Column, delta: Column) -> Column:
        return struct(
            lit(days).alias("days"), date.alias("date_key"), delta.alias("change")
        )

    entries = [build_delta(days, col("date_key"), col("count")) for days in windows]
    exits = [
        build_delta(
            days, date_add("date_key", least("pause", lit(days))), -col("count")
        )
        for days in windows
    ]
    aggs = {
        f"active_{days}d": F.sum(when(col("days") == days, col("change")).otherwise(0))
        for days in windows
    }
    daily_deltas = (
        gap_counts.select("region", inline(array(*entries, *exits)))
        .groupBy("region", "date_key")
        .agg(*[expr.alias(name) for name, expr in aggs.items()])
    )
    cumulative_window = Window.partitionBy("region").orderBy("date_key")
    series = fill_days(daily_deltas, "region", "date_key", dim_date)
    return series.withColumns(
        {name: F.sum(name).over(cumulative_window) for name in aggs}
    )


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Compute buyer retention by first-purchase month and months since that purchase."""
    months = (
        valid_sales(fact)
        .select("customer_id", month_start("date_key").alias("month"))
        .distinct()
    )
    months = months.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
    )
    months_since = (
        months_between("month", "cohort_month").cast("long").alias("months_since")
    )
    cohorts = months.groupBy("cohort_month", months_since).agg(
        count("*").alias("buyers")
    )
    cohorts = cohorts.withColumn(
        "cohort_size", F.max("buyers").over(Window.partitionBy("cohort_month"))
    )
    return cohorts.withColumn("retention", col("buyers") / col("cohort_size"))


def compute_rfm_metrics(fact: DataFrame) -> DataFrame:
    """Compute per-buyer ``recency_days`` (as of the latest sale overall), ``frequency`` and exact ``monetary_usd``."""
    buyers = (
        valid_sales(fact)
        .groupBy("customer_id")
        .agg(
            F.max("date_key").alias("last_day"),
            count_distinct("order_id").alias("frequency"),
            coalesce(exact_sum("revenue_usd"), lit(0)).alias("monetary_usd"),
        )
    )
    buyers = materialize(buyers, "buyers")
    recency = datediff(lit(buyers.agg(F.max("last_day")).first()[0]), "last_day").cast(
        "long"
    )
    return buyers.select(
        "customer_id", recency.alias("recency_days"), "frequency", "monetary_usd"
    )


def customer_rfm(fact: DataFrame, num_quantiles: int = 5) -> DataFrame:
    """Assign each buyer RFM scores from 1 to ``num_quantiles``, based on the fraction of buyers ranked lower.

    Ties get the same score. Only distinct values are ranked, with a single sort for all three metrics.
    """
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": col("monetary_usd"),
    }
    metrics = {
        score_col: metric.cast("decimal(38,4)") for score_col, metric in metrics.items()
    }
    buyers = compute_rfm_metrics(fact)
    counts = (
        buyers.withColumns(metrics)
        .unpivot([], list(metrics), "score", "merit")
        .groupBy("score", "merit")
        .count()
    )
    ranked = running_totals(counts, ["merit"], ["count"], by=["score"])
    quantile = F.expr(
        f"1 + {int(num_quantiles)} * (count_so_far - count) DIV count_total"
    )
    scores = materialize(
        ranked.select("score", "merit", quantile.alias("grade")), "grades"
    )
    for score_col, metric in metrics.items():
        score_lookup = scores.where(col("score") == score_col).select(
            "merit", col("grade").alias(score_col)
        )
        buyers = lookup(buyers.withColumn("merit", metric), score_lookup, "merit").drop(
            "merit"
        )
    return buyers.withColumn("monetary_usd", col("monetary_usd").cast("double"))


def lifetime_value_distribution(lifetime_values: DataFrame) -> DataFrame:
    """Compute total, mean, exact median and exact 90th percentile of lifetime value by customer status and type."""
    group_cols = ["customer_status", "customer_type"]
    value_col = "lifetime_revenue_usd"
    histogram = lifetime_values.groupBy(*group_cols, value_col).agg(
        count("*").alias("count"),
        count_if(col("order_count") > 0).alias("buyers"),
        exact_sum(value_col).alias("total"),
    )
    histogram = materialize(histogram, "lifetime-values")
    total = F.sum("total").cast("double")
    summary = histogram.groupBy(*group_cols).agg(
        F.sum("count").alias("customer_count"),
        F.sum("buyers").alias("buyer_count"),
        total.alias("total_usd"),
        (total / F.sum("count")).alias("mean_usd"),
    )
    percentiles = exact_percentiles(
        histogram, group_cols, value_col, {"median_usd": 0.5, "p90_usd": 0.9}
    )
    return lookup(summary, percentiles, group_cols, null_safe=True)


def lifetime_value_by_status(fact: DataFrame, history: DataFrame) -> DataFrame:
    """Aggregate each customer's valid sales by their active status as of the order date.

    Sales before a customer's first dated snapshot have the status 'unknown'.
    """
    return (
        with_status_at_order(valid_sales(fact), history)
        .groupBy("customer_id", "status_at_order")
        .agg(
            count("*").alias("line_count"),
            count_distinct("order_id").alias("order_count"),
            coalesce(round_to_cents(exact_sum("revenue_usd")), lit(0.0)).alias(
                "revenue_usd"
            ),
        )
    )


def customer_status_changes(history: DataFrame) -> DataFrame:
    """Count new customers, deactivations, reactivations and month-end active customers for each month of history."""
    prev_active = lag("is_active").over(
        Window.partitionBy("customer_id").orderBy("valid_from")
    )
    was_active = col("was_active")
    is_active = col("is_active")
    monthly = (
        history.withColumn("was_active", prev_active)
        .groupBy(month_start("valid_from").alias("month"))
        .agg(
            count_if(was_active.isNull()).alias("new_customers"),
            count_if(was_active & ~is_active).alias("deactivations"),
            count_if(~was_active & is_active).alias("reactivations"),
            (count_if(is_active) - count_if(was_active)).alias("gain"),
        )
    )
    # An unpartitioned window is safe with one row per month. Rows are exploded to forward-fill months without changes.
    month_window = Window.orderBy("month")
    fill_until = coalesce(add_months(lead("month").over(month_window), -1), "month")
    monthly = monthly.withColumns(
        {"active_at_month_end": F.sum("gain").over(month_window), "until": fill_until}
    )
    exploded_months = posexplode(
        sequence("month", "until", F.expr("INTERVAL 1 MONTH"))
    ).alias("since", "each_month")
    change_cols = ("new_customers", "deactivations", "reactivations")
    return monthly.select("*", exploded_months).select(
        col("each_month").alias("month"),
        *[
            when(col("since") == 0, col(name)).otherwise(0).alias(name)
            for name in change_cols
        ],
        "active_at_month_end",
    )
