"""Co-purchase analysis. A basket is the set of products in one order's valid sales."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, greatest, lit, size, try_divide

from orderloom.cleaning.faults import valid_sales
from orderloom.operators.graph import connected_components, undirected_pagerank
from orderloom.operators.itemsets import Baskets
from orderloom.operators.joins import lookup


def build_order_baskets(fact: DataFrame) -> Baskets:
    """Build a basket for each order with a non-null id."""
    return Baskets(valid_sales(fact), "order_id", "product_id")


def product_pairs(baskets: Baskets, min_orders: int = 3) -> DataFrame:
    """Return product pairs that occur in at least ``min_orders`` baskets.

    ``confidence`` is the fraction of the first product's baskets that also contain the second. ``lift`` is the ratio
    of observed co-occurrence to that expected if the products were independent.
    """
    pairs = baskets.frequent_pairs(min_orders).toDF(
        "product_a", "product_b", "pair_orders"
    )
    for side in "ab":
        pairs = lookup(
            pairs,
            baskets.item_counts.toDF(f"product_{side}", f"orders_{side}"),
            f"product_{side}",
        )
    confidence = col("pair_orders") / col("orders_a")
    return pairs.withColumns(
        {"confidence": confidence, "lift": confidence * baskets.count / col("orders_b")}
    )


def find_product_families(pairs: DataFrame, inverse_confidence: int = 20) -> DataFrame:
    """Group products into connected components of strong pairs. Each family's id is its lowest product id.

    A pair is strong if it occurs in at least ``1 / inverse_confidence`` of its more popular product's baskets, which
    prevents best sellers from merging all products into one family.
    """
    strong_pairs = pairs.where(
        col("pair_orders") * inverse_confidence >= greatest("orders_a", "orders_b")
    )
    edges = strong_pairs.select("product_a", "product_b").toDF("src", "dst")
    members = connected_components(edges).toDF("product_id", "family_id")
    return lookup(
        members,
        members.groupBy("family_id").agg(count("*").alias("family_size")),
        "family_id",
    )


def compute_product_centrality(pairs: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute PageRank over product pairs, weighted by order count. High-scoring products drive co-purchases."""
    edges = pairs.select("product_a", "product_b", "pair_orders").toDF(
        "src", "dst", "weight"
    )
    return undirected_pagerank(edges, iterations).withColumnRenamed(
        "node", "product_id"
    )


def find_frequent_itemsets(
    baskets: Baskets,
    min_orders: int = 5,
    inverse_support: int = 5000,
    max_size: int = 4,
) -> DataFrame:
    """Find itemsets of 2 to ``max_size`` products with count >= ``min_orders`` and support >= ``1 / inverse_support``."""
    itemsets = baskets.frequent_itemsets(
        max(min_orders, math.ceil(baskets.count / inverse_support)), max_size
    )
    return itemsets.select(
        col("itemset").alias("product_ids"),
        size("itemset").cast("long").alias("set_size"),
        col("count").alias("order_count"),
        try_divide("count", lit(baskets.count)).alias("support"),
    )
