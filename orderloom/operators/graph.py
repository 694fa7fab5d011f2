"""Iterative graph algorithms built on joins and aggregations. No step collects a node's full adjacency list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from orderloom.operators.joins import lookup
from orderloom.sources.scratch import materialize

_ITERATIONS_PER_CHECKPOINT = 5


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute the minimum hop count (``distance``) from each ``src`` to every ``dst`` reachable in one or more hops.

    A node reaches itself only through a cycle. Each iteration doubles the path length covered, so deep graphs need
    few iterations.
    """
    paths = materialize(
        edges.select("src", "dst", lit(1).cast("long").alias("distance")).distinct(),
        "paths",
    )
    max_hops = 1
    while not (frontier := paths.where(col("distance") == max_hops)).isEmpty():
        suffixes = paths.select(
            col("src").alias("via"),
            "dst",
            (col("distance") + max_hops).alias("distance"),
        )
        extended = lookup(
            frontier.select("src", col("dst").alias("via")), suffixes, "via", "inner"
        ).drop("via")
        shortest = (
            paths.unionByName(extended)
            .groupBy("src", "dst")
            .agg(F.min("distance").alias("distance"))
        )
        paths = materialize(shortest, "paths")
        max_hops *= 2
    return paths


def _with_min_neighbour(links: DataFrame, join_key: str) -> DataFrame:
    return lookup(
        links, links.groupBy("high").min("low").toDF(join_key, "least"), join_key
    )


def _is_star_forest(links: DataFrame) -> bool:
    endpoints = links.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("degree")
    )
    return degrees.where((col("is_high") == 1) & (col("degree") > 1)).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that is linked to another with its ``component``, the minimum node id in that component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), until every node links directly to its label. The edge count never grows, and a path graph
    converges in a number of iterations logarithmic in its length.
    """
    links = edges.select(
        greatest("src", "dst").alias("high"), least("src", "dst").alias("low")
    )
    links = materialize(links.where(col("high") != col("low")), "links")
    while not _is_star_forest(links):
        large_star = (
            _with_min_neighbour(links, "low")
            .select("high", coalesce("least", "low").alias("low"))
            .distinct()
        )
        new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
        small_star = _with_min_neighbour(large_star, "high").select(
            new_high.alias("high"), col("least").alias("low")
        )
        links = materialize(small_star.distinct(), "links")
    return (
        links.select("high", "low")
        .union(links.select("low", "low").distinct())
        .toDF("node", "component")
    )


def undirected_pagerank(
    edges: DataFrame, iterations: int, damping: float = 0.85
) -> DataFrame:
    """Compute the weighted PageRank and degree (``neighbours``) of each ``node``. Scores sum to 1.

    ``edges`` must list each undirected edge once, with ``src``, ``dst`` and a positive ``weight``.
    """
    materialized_edges = materialize(edges.select("src", "dst", "weight"), "edges")
    arcs = materialized_edges.union(materialized_edges.select("dst", "src", "weight"))
    strengths = arcs.groupBy("src").agg(F.sum("weight").alias("strength"))
    prob = (col("weight") / col("strength")).alias("share")
    transitions = materialize(
        lookup(arcs, strengths, "src").select(col("src").alias("node"), "dst", prob),
        "shares",
    )

    # Scores stay scaled by the node count, so the count is only needed for the final normalization.
    scores = transitions.groupBy("node").agg(
        count("*").alias("neighbours"), lit(1.0).alias("score")
    )
    node_count = scores.count()
    for iteration in range(1, iterations + 1):
        contributions = lookup(
            transitions, scores.select("node", "score"), "node"
        ).drop("node")
        scores = contributions.groupBy(col("dst").alias("node")).agg(
            count("*").alias("neighbours"),
            (1 - damping + damping * F.sum(col("score") * col("share"))).alias("score"),
        )
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            scores = materialize(scores, "scores")
    return scores.withColumn("score", col("score") / max(node_count, 1))
