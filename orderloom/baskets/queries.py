"""Co-purchase analysis of the raw Parquet tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.baskets import copurchase
from orderloom.model.views import ModelViews


def product_pairs(spark: SparkSession, data_dir: str, min_orders: int = 3) -> DataFrame:
    """Return co-purchased product pairs with their confidence and lift."""
    baskets = copurchase.build_order_baskets(
        ModelViews.open(spark, data_dir).flagged_by("order_id")
    )
    return copurchase.product_pairs(baskets, min_orders)


def product_families(
    spark: SparkSession, data_dir: str, inverse_confidence: int = 20
) -> DataFrame:
    """Return product families: the connected components of strong co-purchase pairs."""
    return copurchase.find_product_families(
        product_pairs(spark, data_dir), inverse_confidence
    )


def product_centrality(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Return each product's PageRank centrality in the co-purchase graph."""
    return copurchase.compute_product_centrality(
        product_pairs(spark, data_dir), iterations
    )


def frequent_baskets(
    spark: SparkSession, data_dir: str, min_orders: int = 5, inverse_support: int = 5000
) -> DataFrame:
    """Return all frequent itemsets of two to four products."""
    baskets = copurchase.build_order_baskets(
        ModelViews.open(spark, data_dir).flagged_by("order_id")
    )
    return copurchase.find_frequent_itemsets(baskets, min_orders, inverse_support)
