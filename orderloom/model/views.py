"""Star schema views over the raw feeds, for ad hoc queries that do not publish any tables."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderloom.cleaning.catalog import clean_categories, clean_products
from orderloom.cleaning.customers import clean_customers
from orderloom.cleaning.faults import (
    flag_and_join_products,
    flag_distinct_rows,
    flag_faults,
)
from orderloom.cleaning.orders import (
    standardize_dated_rows,
    normalize_order_lines,
    price_lines,
    plan_product_layout,
    count_rows_per_day,
)
from orderloom.cleaning.rates import clean_rates
from orderloom.model import history, star
from orderloom.operators.joins import lookup
from orderloom.operators.layout import KeyLayout
from orderloom.operators.ordering import sample_for_range_bounds
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import RawFeeds, read_raw_tables


class ModelViews:
    """Dimensions and order line views of increasing compute cost, all using the model's column names.

    Reports should use the cheapest order line view that meets their needs. The published fact table can replace
    ``priced_lines``, and also the other views when duplicates do not affect the result.
    """

    def __init__(self, feeds: RawFeeds):
        self.feeds = feeds

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str) -> "ModelViews":
        """Create views over the raw Parquet tables in ``data_dir``."""
        return cls(read_raw_tables(spark, data_dir))

    @cached_property
    def categories(self) -> DataFrame:
        return clean_categories(self.feeds.categories)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return star.dim_customer(clean_customers(self.feeds.customers))

    @cached_property
    def customer_history(self) -> DataFrame:
        """The SCD Type 2 customer dimension, materialized on first access because as-of joins read it twice."""
        return materialize(
            history.customer_history(self.feeds.customers), "customer-history"
        )

    @cached_property
    def dim_product(self) -> DataFrame:
        return star.dim_product(self._products)

    @cached_property
    def dim_currency_rate(self) -> DataFrame:
        return star.dim_currency_rate(clean_rates(self.feeds.rates))

    @cached_property
    def dim_date(self) -> DataFrame:
        return star.dim_date(count_rows_per_day(self.feeds.orders))

    @cached_property
    def raw_row_count(self) -> int:
        """The row count of the raw order feed, which approximates the number of order lines."""
        return self.feeds.orders.count()

    @cached_property
    def customer_layout(self) -> KeyLayout:
        """A partition layout keyed by customer, computed from the raw rows and usable with any order line view."""
        return KeyLayout.of(
            star.rename_to_fact_columns(self.feeds.orders.select("cust_id")),
            "customer_id",
        )

    def of_products(self, products: DataFrame) -> "ModelViews":
        """Return views with orders filtered to a subset of ``dim_product``. The filter is applied before cleaning."""
        product_ids = products.select(col("product_id").alias("prod_id"))
        orders = lookup(self.feeds.orders, product_ids, "prod_id", "left_semi")
        return ModelViews(RawFeeds(**self.feeds.tables() | {"orders": orders}))

    @cached_property
    def flagged_rows(self) -> DataFrame:
        """All dated raw rows with fault flags, including duplicates."""
        dated_rows = standardize_dated_rows(self.feeds.orders)
        return star.rename_to_fact_columns(
            flag_faults(dated_rows, self.feeds.customers, self.feeds.products)
        )

    def flagged_by(self, *columns: str) -> DataFrame:
        """Return distinct flagged lines, keeping only the given additional ``columns`` of the cleaned lines."""
        raw = self.feeds.orders
        flagged = flag_distinct_rows(
            standardize_dated_rows(raw),
            self.feeds.customers,
            self.feeds.products,
            *columns,
            stand_in=raw
        )
        return star.rename_to_fact_columns(flagged)

    @cached_property
    def flagged_lines(self) -> DataFrame:
        """Deduplicated order lines, flagged but not priced."""
        flagged = flag_faults(
            self._lines, self.feeds.customers, self.feeds.products, layout=self._layout
        )
        return star.rename_to_fact_columns(flagged)

    @cached_property
    def listed_lines(self) -> DataFrame:
        """Order lines at the fact table's grain (one row per line and product listing), flagged but not priced."""
        customers = self.feeds.customers
        listings = self._products.select("prod_id")
        return star.rename_to_fact_columns(
            flag_and_join_products(
                self._lines, customers, listings, layout=self._layout
            )
        )

    @cached_property
    def priced_lines(self) -> DataFrame:
        """The fact table without its line ids."""
        return star.build_fact_without_line_id(self._orders)

    @cached_property
    def fact_order_line(self) -> DataFrame:
        """The fact table. Its sort is planned from raw rows and unpriced lines, so each line is priced once."""
        unpriced_lines = self._layout.lookup(
            self._lines, self._products.select("prod_id")
        )
        sample = standardize_dated_rows(
            sample_for_range_bounds(self.feeds.orders, self.raw_row_count)
        )
        return star.fact_order_line(
            self._orders, self.raw_row_count, sample=sample, keys=unpriced_lines
        )

    @cached_property
    def _products(self) -> DataFrame:
        return clean_products(self.feeds.products, self.categories)

    @cached_property
    def _layout(self) -> KeyLayout:
        return plan_product_layout(self.feeds.orders)

    @cached_property
    def _lines(self) -> DataFrame:
        return normalize_order_lines(self.feeds.orders, layout=self._layout)

    @cached_property
    def _orders(self) -> DataFrame:
        lookup_tables = self.feeds.customers, self._products, self.dim_currency_rate
        return price_lines(self._lines, *lookup_tables, layout=self._layout)
