"""Exchange rate audits: conflicts, gaps, and freshness of the rates used for pricing."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    explode,
    lag,
    lead,
    max_by,
    min_by,
    sequence,
    try_divide,
    when,
)

from orderloom.cleaning.rates import RATE_KEY, parse_dated_quotes, with_effective_rate
from orderloom.functions.dates import month_start
from orderloom.operators.joins import lookup


def find_rate_conflicts(raw_rates: DataFrame) -> DataFrame:
    """Find conflicting rates per currency and date, and report the rate kept. Null counts as a distinct rate."""
    return (
        parse_dated_quotes(raw_rates)
        .groupBy(*RATE_KEY)
        .agg(
            count("*").alias("quote_count"),
            min_by("conversion", "src_pos").alias("kept_rate"),
            max_by("conversion", "src_pos").alias("last_rate"),
            F.min("conversion").alias("min_rate"),
            F.max("conversion").alias("max_rate"),
            count("conversion").alias("filled"),
        )
        .where("min_rate < max_rate OR (filled > 0 AND filled < quote_count)")
        .drop("filled")
    )


def forward_fill_daily_rates(rates: DataFrame) -> DataFrame:
    """Forward-fill each currency's clean rate daily, from its first quote to the last date in the feed."""
    quotes = rates.where(col("currency").isNotNull()).withColumnRenamed(
        "rate_date", "quoted_on"
    )
    next_quote_date = lead("quoted_on").over(
        Window.partitionBy("currency").orderBy("quoted_on")
    )
    valid_to = coalesce(
        date_sub(next_quote_date, 1), quotes.agg(F.max("quoted_on")).scalar()
    )
    intervals = quotes.withColumn("last_day", valid_to)
    daily_rates = intervals.withColumn(
        "rate_date", explode(sequence("quoted_on", "last_day"))
    )
    age_days = datediff("rate_date", "quoted_on").cast("long").alias("age_days")
    return daily_rates.select(
        "currency", "rate_date", "quoted_on", "rate_to_usd", age_days
    )


def rate_coverage(lines: DataFrame, products: DataFrame, rates: DataFrame) -> DataFrame:
    """Count normalized order lines with a same-day, forward-filled or missing rate, per currency and month."""
    lines_with_currency = lookup(
        lines, products.select("prod_id", "currency"), "prod_id"
    )
    daily_counts = with_effective_rate(
        lines_with_currency.groupBy("currency", "order_date").count(), rates
    )
    age_days = when(
        col("rate_to_usd").isNotNull(), datediff("order_date", "rate_date").cast("long")
    )
    categories = {
        "fresh_lines": age_days == 0,
        "carried_lines": age_days > 0,
        "no_rate_lines": age_days.isNull(),
    }
    return daily_counts.groupBy(
        "currency", month_start("order_date").alias("month")
    ).agg(
        F.sum("count").alias("line_count"),
        *[
            F.sum(when(condition, col("count")).otherwise(0)).alias(name)
            for name, condition in categories.items()
        ],
        F.max(age_days).alias("max_age_days"),
    )


def find_rate_jumps(rates: DataFrame, max_change: float = 0.02) -> DataFrame:
    """Find clean rates that are non-positive or change by more than ``max_change`` relative to the previous rate.

    One mistyped rate misprices a whole day of sales without failing any validation rule, and appears as two jumps.
    """
    currency_window = Window.partitionBy("currency").orderBy("rate_date")
    lag_cols = {
        "previous_date": lag("rate_date").over(currency_window),
        "previous_rate": lag("rate_to_usd").over(currency_window),
    }
    changes = (
        rates.dropna()
        .withColumns(lag_cols)
        .withColumn("change", try_divide("rate_to_usd", "previous_rate") - 1)
    )
    return changes.where((F.abs("change") > max_change) | (col("rate_to_usd") <= 0))
