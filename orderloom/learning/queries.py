"""Train and score models on the raw Parquet tables in ``data_dir``, saving them under ``<out_dir>/models``.

Each run saves a new model version without overwriting earlier ones.
Results include the actual outcome after the cutoff next to each prediction, so a past cutoff acts as a backtest.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.cleaning.faults import valid_sales
from orderloom.cleaning.orders import standardize_dated_rows
from orderloom.cleaning.queries import clean_customers, clean_products
from orderloom.learning import (
    cancellations,
    customer_outlook,
    demand,
    product_categories,
    segments,
    unusual_orders,
)
from orderloom.learning.product_categories import DEFAULT_HASH_WIDTH
from orderloom.model.views import ModelViews
from orderloom.reports.customers import compute_rfm_metrics
from orderloom.sources.tables import read_table
from orderloom.sources.warehouse import Warehouse

DEFAULT_CUTOFF = date(2024, 7, 1)
DEFAULT_FORECAST_START = date(2024, 12, 4)


def predict_customer_churn(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Predict each buyer's probability of making no purchase in the six months from ``cutoff``."""
    model_path = Warehouse(spark, out_dir).new_version("models", "customer_churn")
    train_df, scoring_df = customer_outlook.buyer_outlooks(
        ModelViews.open(spark, data_dir).flagged_lines, cutoff
    )
    customer_outlook.train_churn(train_df, model_path)
    return customer_outlook.score_churn(scoring_df, model_path)


def predict_customer_value(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Predict each buyer's spend in the six months from ``cutoff``."""
    model_path = Warehouse(spark, out_dir).new_version("models", "customer_value")
    train_df, scoring_df = customer_outlook.buyer_outlooks(
        ModelViews.open(spark, data_dir).priced_lines, cutoff
    )
    customer_outlook.train_value(train_df, model_path)
    return customer_outlook.score_value(scoring_df, model_path)


def predict_order_cancellation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Predict the cancellation probability of each order placed on or after ``cutoff``."""
    model_path = Warehouse(spark, out_dir).new_version("models", "order_cancellation")
    orders = standardize_dated_rows(read_table(spark, data_dir, "raw_orders"))
    train_df, scoring_df = cancellations.order_examples(
        orders, clean_customers(spark, data_dir), cutoff
    )
    cancellations.train_cancellation(train_df, model_path)
    return cancellations.score_cancellation(scoring_df, model_path)


def predict_product_category(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    hash_width: int = DEFAULT_HASH_WIDTH,
) -> DataFrame:
    """Predict every product's category with a model trained on the names of labelled products."""
    model_path = Warehouse(spark, out_dir).new_version("models", "product_category")
    examples = product_categories.build_product_examples(
        clean_products(spark, data_dir)
    )
    is_trained = product_categories.train_categories(examples, model_path, hash_width)
    return product_categories.score_categories(
        examples, model_path if is_trained else None
    )


def forecast_category_demand(
    spark: SparkSession,
    data_dir: str,
    start: date = DEFAULT_FORECAST_START,
    horizon_days: int = 28,
) -> DataFrame:
    """Forecast daily units per category group for ``horizon_days`` days from ``start``."""
    views = ModelViews.open(spark, data_dir)
    return demand.forecast_category_demand(
        views.listed_lines, views.dim_product, start, horizon_days
    )


def segment_customers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    segment_count: int = 5,
) -> DataFrame:
    """Assign each buyer to a segment by recency, frequency and monetary value (RFM)."""
    buyers = segments.standardize_buyers(
        compute_rfm_metrics(ModelViews.open(spark, data_dir).priced_lines)
    )
    centroids = Warehouse(spark, out_dir).write(
        "models", "segment_centres", segments.fit_centroids(buyers, segment_count)
    )
    return segments.assign_segments(buyers, centroids)


def detect_unusual_orders(
    spark: SparkSession, data_dir: str, min_score: float = 4.5
) -> DataFrame:
    """Return orders that pass validation but are outliers against their customer's baseline."""
    return unusual_orders.detect_unusual_orders(
        ModelViews.open(spark, data_dir).priced_lines, min_score
    )
