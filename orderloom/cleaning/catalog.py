"""Clean the category hierarchy and the product price list."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lower, when

from orderloom.functions.text import trimmed, upper_trimmed
from orderloom.operators.joins import lookup

# Parent of the top-level categories, matched case-insensitively.
ROOT_CATEGORY = "all"


def clean_categories(raw_categories: DataFrame, root: str = ROOT_CATEGORY) -> DataFrame:
    """Trim names and add ``category_group``: the parent, or the category itself if it is top-level."""
    name, parent = trimmed("child"), trimmed("parent")
    return raw_categories.select(
        "cat_id",
        name.alias("category_name"),
        parent.alias("parent_category"),
        when(lower(parent) == root.lower(), name)
        .otherwise(parent)
        .alias("category_group"),
    )


def clean_products(raw_products: DataFrame, categories: DataFrame) -> DataFrame:
    """Normalise names and currencies and left join the clean categories. Unknown categories yield nulls.

    Nothing is deduplicated: duplicate products are kept, and a duplicate category id fans out its products.
    """
    products = raw_products.select(
        "prod_id",
        "cat_id",
        trimmed("prod_name").alias("prod_name"),
        "price",
        upper_trimmed("currency").alias("currency"),
    )
    return lookup(
        products,
        categories.select("cat_id", "category_name", "category_group"),
        "cat_id",
    )
