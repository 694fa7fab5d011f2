"""Product ABC classification, category revenue rollups and quantity outlier detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, greatest, lit, when

from orderloom.cleaning.faults import filter_valid_lines, valid_sales
from orderloom.cleaning.orders import LINE_COLUMNS
from orderloom.functions.money import as_usd, exact_sum
from orderloom.operators.joins import lookup
from orderloom.operators.ordering import exact_percentiles, running_totals
from orderloom.sources.scratch import materialize


def product_abc_classes(
    fact: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes by cumulative revenue share.

    A product is 'A' if higher-ranked products account for less than ``a_percent`` of revenue, 'B' if they account for
    less than ``b_percent``, and 'C' otherwise. Thresholds are compared using exact decimals.
    """
    products = (
        valid_sales(fact)
        .groupBy("product_id")
        .agg(exact_sum("revenue_usd").alias("revenue"))
    )
    products_with_revenue = products.where(col("revenue") > 0).withColumn(
        "products", lit(1)
    )
    ranked = running_totals(
        products_with_revenue, [desc("revenue"), "product_id"], ["revenue", "products"]
    )
    cumulative = col("revenue_so_far")
    total = col("revenue_total")
    prior_scaled = (cumulative - col("revenue")) * 100
    return ranked.select(
        "product_id",
        col("revenue").cast("double").alias("revenue_usd"),
        col("products_so_far").alias("position"),
        (cumulative.cast("double") / total.cast("double")).alias("cumulative_share"),
        when(prior_scaled < total * a_percent, "A")
        .when(prior_scaled < total * b_percent, "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def category_tree_revenue(
    fact: DataFrame, dim_product: DataFrame, ancestors: DataFrame
) -> DataFrame:
    """Roll up valid sales to every level of the category tree. A line counts once under each ancestor."""
    product_sales = (
        valid_sales(fact)
        .groupBy("product_id")
        .agg(
            count("*").alias("lines"),
            F.sum("quantity").alias("units"),
            exact_sum("revenue_usd").alias("revenue"),
        )
    )
    product_ancestors = lookup(
        dim_product,
        ancestors.select("category_name", "ancestor"),
        "category_name",
        "inner",
    )
    product_categories = product_ancestors.select(
        "product_id", col("ancestor").alias("category_name")
    ).distinct()
    return (
        product_sales.join(product_categories, "product_id")
        .groupBy("category_name")
        .agg(
            F.sum("lines").alias("line_count"),
            count("*").alias("product_count"),
            F.sum("units").alias("units"),
            as_usd(F.sum("revenue")).alias("revenue_usd"),
        )
    )


def quantity_outliers(
    flagged_lines: DataFrame, deviations: float = 50.0, min_lines: int = 20
) -> DataFrame:
    """Return valid lines whose quantity is more than ``deviations`` MADs above their product's median.

    The median absolute deviation (MAD) is floored at 1. Products need at least ``min_lines`` valid lines. Both
    medians are exact and computed from a quantity histogram, so high-volume products do not cause skew.
    """
    lines = filter_valid_lines(flagged_lines)
    histogram = materialize(lines.groupBy("prod_id", "quantity").count(), "quantities")
    # Valid quantities and the floored MAD are at least 1, so no quantity up to this bound can be an outlier.
    lower_bound = 1 + deviations if deviations >= 0 else 0
    product_stats = histogram.groupBy("prod_id").agg(
        F.sum("count").alias("lines"), F.max("quantity").alias("most")
    )
    candidate_products = product_stats.where(
        (col("lines") >= min_lines) & (col("most") > lower_bound)
    )
    histogram = lookup(histogram, candidate_products, "prod_id", "left_semi")

    medians = exact_percentiles(
        histogram, ["prod_id"], "quantity", {"median_quantity": 0.5}
    )
    abs_deviations = lookup(histogram, medians, "prod_id")
    abs_deviations = abs_deviations.withColumn(
        "distance", F.abs(col("quantity") - col("median_quantity"))
    )
    mad_stats = exact_percentiles(
        abs_deviations, ["prod_id", "median_quantity"], "distance", {"deviation": 0.5}
    )

    threshold = col("median_quantity") + deviations * greatest("deviation", lit(1.0))
    candidate_lines = lines.where(col("quantity") > lower_bound).select(*LINE_COLUMNS)
    return lookup(candidate_lines, mad_stats, "prod_id").where(
        col("quantity") > threshold
    )
