"""Resolve the full category hierarchy, beyond the single parent level covered by ``category_group``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, lower

from orderloom.cleaning.catalog import ROOT_CATEGORY
from orderloom.operators.graph import shortest_paths
from orderloom.operators.joins import lookup


def category_ancestors(categories: DataFrame) -> DataFrame:
    """Build a closure table pairing each category name with itself and its ancestors, with the shortest distance.

    Supports multiple parents, parents without a row of their own, and cycles.
    ``ancestor_is_top`` flags ancestors with no parent, and ``in_cycle`` flags categories that are part of a cycle.
    """
    nodes = categories.where(col("category_name").isNotNull())
    edges = nodes.where(lower("parent_category") != ROOT_CATEGORY).select(
        "category_name", "parent_category"
    )
    paths = shortest_paths(edges.toDF("src", "dst")).toDF(
        "category_name", "ancestor", "distance"
    )

    is_cycle = col("category_name") == col("ancestor")
    self_paths = nodes.select(
        "category_name",
        col("category_name").alias("ancestor"),
        lit(0).alias("distance"),
    )
    ancestors = self_paths.distinct().unionByName(paths.where(~is_cycle))
    non_roots = edges.select(
        col("category_name").alias("ancestor"), lit(False).alias("ancestor_is_top")
    )
    cycle_nodes = paths.where(is_cycle).select(
        "category_name", lit(True).alias("in_cycle")
    )
    flagged = lookup(
        lookup(ancestors, non_roots.distinct(), "ancestor"),
        cycle_nodes,
        "category_name",
    )
    return flagged.fillna({"ancestor_is_top": True, "in_cycle": False})
