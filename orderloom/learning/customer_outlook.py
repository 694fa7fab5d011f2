"""Customer churn and spend prediction over a six-month horizon.

Training uses features as of six months before the cutoff and labels from those six months. Scoring uses features
as of the cutoff, so no data on or after the cutoff leaks into features or training labels.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_if,
    datediff,
    explode,
    greatest,
    least,
    lit,
    log1p,
    when,
)

from orderloom.cleaning.faults import valid_sales
from orderloom.functions.money import as_usd, exact_sum
from orderloom.learning import linear
from orderloom.session import run_concurrently
from orderloom.sources.files import join_path
from orderloom.sources.scratch import materialize

HORIZON_MONTHS = 6
_RECENT_DAYS = (90, 180, 365)


def buyer_outlooks(fact: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Build training and scoring sets with each buyer's purchase history features and outcome labels.

    Both sets are computed in a single pass over the lines. Unpriced lines are accepted if amounts are not needed.
    """
    revenue = col("revenue_usd") if "revenue_usd" in fact.columns else lit(0)
    daily_sales = (
        valid_sales(fact)
        .groupBy("customer_id", "date_key")
        .agg(exact_sum(revenue).alias("revenue"))
    )
    sales_as_of = daily_sales.withColumn(
        "as_of", explode(array(add_months(lit(cutoff), -HORIZON_MONTHS), lit(cutoff)))
    )
    age_days = when(col("date_key") < col("as_of"), datediff("as_of", "date_key"))
    is_in_horizon = age_days.isNull() & (
        col("date_key") < add_months("as_of", HORIZON_MONTHS)
    )
    buyers = sales_as_of.groupBy("as_of", "customer_id").agg(
        F.min(age_days).alias("recency"),
        F.max(age_days).alias("tenure"),
        count(age_days).alias("buying_days"),
        *[
            count_if(age_days <= lookback).alias(f"buying_days_{lookback}")
            for lookback in _RECENT_DAYS
        ],
        as_usd(F.sum(when(age_days.isNotNull(), col("revenue")))).alias("past_usd"),
        (count_if(is_in_horizon) == 0).alias("churned"),
        as_usd(F.sum(when(is_in_horizon, col("revenue")))).alias("actual_usd"),
    )
    buyers = materialize(buyers.where(col("buying_days") > 0), "buyer-outlooks")
    return buyers.where(col("as_of") < cutoff), buyers.where(col("as_of") == cutoff)


def _purchase_behavior_features() -> list[Column]:
    # Expected number of purchase days since the last purchase, at the buyer's purchase frequency up to that point.
    missed_purchases = (
        col("recency") * col("buying_days") / (col("tenure") - col("recency") + 90)
    )
    count_cols = [
        "recency",
        "tenure",
        "buying_days",
        *[f"buying_days_{lookback}" for lookback in _RECENT_DAYS],
    ]
    return [
        *map(log1p, count_cols),
        log1p(missed_purchases),
        least(missed_purchases, lit(10)),
    ]


def _value_features() -> list[Column]:
    return [
        *_purchase_behavior_features(),
        log1p(greatest("past_usd", lit(0)) / col("buying_days")),
    ]


def train_churn(buyers: DataFrame, path: str) -> None:
    """Train a classifier for churn (no purchase in the next six months) and save it to ``path``."""
    linear.train_classifier(buyers, _purchase_behavior_features(), col("churned"), path)


def score_churn(buyers: DataFrame, path: str) -> DataFrame:
    """Return each buyer's ``churn_probability`` from the saved model, with the ``churned`` label observed so far."""
    scored = linear.with_probability(
        buyers, _purchase_behavior_features(), path, "churn_probability"
    )
    return scored.select("customer_id", "churned", "churn_probability")


def train_value(buyers: DataFrame, path: str) -> None:
    """Train a churn model and a six-month spend model for retained buyers, and save both under ``path``."""
    run_concurrently(
        buyers.sparkSession,
        lambda: train_churn(buyers, join_path(path, "churn")),
        lambda: linear.train_amount_model(
            buyers, _value_features(), col("actual_usd"), join_path(path, "spend")
        ),
    )


def score_value(buyers: DataFrame, path: str) -> DataFrame:
    """Return each buyer's ``predicted_usd`` (retention probability times spend if retained) and ``actual_usd``."""
    scored = linear.with_probability(
        buyers,
        _purchase_behavior_features(),
        join_path(path, "churn"),
        "churn_probability",
    )
    scored = linear.with_expected_amount(
        scored, _value_features(), join_path(path, "spend"), "spend"
    )
    predicted_usd = (1 - col("churn_probability")) * col("spend")
    return scored.select(
        "customer_id", "actual_usd", predicted_usd.alias("predicted_usd")
    )
