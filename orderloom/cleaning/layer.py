"""The five clean-layer tables, derived from the feeds or persisted as a restart point."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from orderloom.cleaning.catalog import clean_categories, clean_products
from orderloom.cleaning.customers import clean_customers
from orderloom.cleaning.orders import (
    normalize_order_lines,
    price_lines,
    plan_product_layout,
)
from orderloom.cleaning.rates import clean_rates
from orderloom.rules import DEFAULT_RULES, BusinessRules
from orderloom.session import run_concurrently
from orderloom.sources.tables import RawFeeds, TableSet
from orderloom.sources.warehouse import FileFormat, Warehouse

CLEAN_SCHEMAS = {
    "customers": """cust_id bigint, created_at date, country string, region string, customer_type string,
        zip string, is_active boolean""",
    "categories": "cat_id bigint, category_name string, parent_category string, category_group string",
    "products": """prod_id bigint, cat_id bigint, prod_name string, price double, currency string,
        category_name string, category_group string""",
    "rates": "rate_date date, currency string, rate_to_usd double",
    "orders": """order_id string, cust_id bigint, prod_id bigint, order_ts timestamp_ntz, order_date date,
        status string, quantity double, currency string, price double, rate_to_usd double, unit_price_usd double,
        revenue_usd double, is_faulty boolean, fault_reason string, is_valid_sale boolean""",
}


@dataclass(frozen=True)
class CleanLayer(TableSet):
    """The cleaned feeds, with the schemas defined in ``CLEAN_SCHEMAS``."""

    customers: DataFrame
    categories: DataFrame
    products: DataFrame
    rates: DataFrame
    orders: DataFrame


def clean_feeds(feeds: RawFeeds) -> CleanLayer:
    """Build the clean layer as views over the feeds. Orders and rates are profiled eagerly to plan their joins."""
    categories = clean_categories(feeds.categories)
    products = clean_products(feeds.products, categories)
    rates = clean_rates(feeds.rates)
    layout = plan_product_layout(feeds.orders)
    lines = normalize_order_lines(feeds.orders, layout=layout)
    orders = price_lines(lines, feeds.customers, products, rates, layout=layout)
    return CleanLayer(
        clean_customers(feeds.customers), categories, products, rates, orders
    )


def store_clean_layer(
    feeds: RawFeeds,
    warehouse: Warehouse,
    file_format: FileFormat = "parquet",
    rules: BusinessRules = DEFAULT_RULES,
    layer: str = "clean",
    csv_compression: str = "none",
) -> CleanLayer:
    """Clean the feeds, overwrite the clean tables in the ``layer`` directory and return the stored tables.

    Lookup tables are written first so that the order joins are planned from their actual sizes.
    """
    write = {
        "parquet": warehouse.write,
        "csv": partial(warehouse.write_csv, compression=csv_compression),
    }[file_format]
    category_tree = clean_categories(feeds.categories)
    warehouse.mark_incomplete(layer)
    customers, categories, products, rates, layout = run_concurrently(
        warehouse.spark,
        lambda: write(layer, "clean_customers", clean_customers(feeds.customers)),
        lambda: write(layer, "clean_categories", category_tree),
        lambda: write(
            layer, "clean_products", clean_products(feeds.products, category_tree)
        ),
        lambda: write(layer, "clean_rates", clean_rates(feeds.rates)),
        lambda: plan_product_layout(feeds.orders),
    )
    lines = normalize_order_lines(feeds.orders, rules, layout)
    orders = write(
        layer,
        "clean_orders",
        price_lines(lines, customers, products, rates, rules, layout),
    )
    warehouse.mark_complete(layer, file_format)
    return CleanLayer(customers, categories, products, rates, orders)


def open_clean_layer(warehouse: Warehouse) -> CleanLayer:
    """Read the clean tables from Parquet or CSV with typed dates and timestamps. Fail if the layer is incomplete."""
    read = {"parquet": warehouse.read, "csv": warehouse.read_csv}[
        warehouse.require_complete("clean")
    ]
    return CleanLayer(
        **{
            feed: read("clean", f"clean_{feed}", schema)
            for feed, schema in CLEAN_SCHEMAS.items()
        }
    )
