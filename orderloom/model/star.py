"""The star schema: an order line fact table and four dimensions."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import dayofmonth, explode, month, sequence, year

from orderloom.cleaning.orders import shuffle_without_derived_columns
from orderloom.cleaning.rates import RATE_COLUMNS
from orderloom.functions.dates import weekday_name
from orderloom.operators.ordering import number_rows
from orderloom.sources.tables import TableSet

# Map cleaned order line and product columns to their names in the model.
_LINE_COLUMN_RENAMES = {
    "cust_id": "customer_id",
    "prod_id": "product_id",
    "order_date": "date_key",
    "price": "unit_price_local",
}
_PRODUCT_COLUMN_RENAMES = {
    "prod_id": "product_id",
    "prod_name": "product_name",
    "cat_id": "category_id",
    "price": "list_price",
}

_FACT_COLUMNS = (
    "order_id",
    "customer_id",
    "product_id",
    "date_key",
    "order_ts",
    "status",
    "quantity",
    "currency",
    "unit_price_local",
    "rate_to_usd",
    "unit_price_usd",
    "revenue_usd",
    "is_faulty",
    "fault_reason",
    "is_valid_sale",
)

# Sort order for assigning line ids. Lines that tie on all of these are identical, so the ids are deterministic.
LINE_SORT_COLUMNS = (
    "order_ts",
    "order_id",
    "product_id",
    "customer_id",
    "quantity",
    "status",
    "unit_price_local",
    "currency",
)


@dataclass(frozen=True)
class StarSchema(TableSet):
    """The published tables. The fact table includes faulty lines, so its foreign keys can be null or orphaned."""

    dim_customer: DataFrame
    dim_product: DataFrame
    dim_currency_rate: DataFrame
    dim_date: DataFrame
    fact_order_line: DataFrame


# The intended grain of each table. It is tested, not enforced.
TABLE_KEYS = {
    "dim_customer": ("customer_id",),
    "dim_product": ("product_id",),
    "dim_currency_rate": ("rate_date", "currency"),
    "dim_date": ("date_key",),
    "fact_order_line": ("order_line_id",),
}


def rename_to_fact_columns(lines: DataFrame) -> DataFrame:
    """Rename order line columns to match the fact table. Accepts lines at any stage of cleaning."""
    return lines.withColumnsRenamed(_LINE_COLUMN_RENAMES)


def dim_customer(customers: DataFrame) -> DataFrame:
    """Build the current-state customer dimension from cleaned customers."""
    return customers.withColumnRenamed("cust_id", "customer_id")


def dim_product(products: DataFrame) -> DataFrame:
    """Build the product dimension from cleaned listings, with denormalized category columns."""
    return products.withColumnsRenamed(_PRODUCT_COLUMN_RENAMES).select(
        "product_id",
        "product_name",
        "category_id",
        "category_name",
        "category_group",
        "list_price",
        "currency",
    )


def dim_currency_rate(rates: DataFrame) -> DataFrame:
    """Build the exchange rate dimension from observed rates. Days without a quote are omitted."""
    return rates.select(*RATE_COLUMNS)


def dim_date(lines: DataFrame) -> DataFrame:
    """Build one row per calendar day from the first to the last ``order_date``, including faulty lines' dates."""
    date_range = lines.agg(
        sequence(F.min("order_date"), F.max("order_date")).alias("days")
    )
    return date_range.select(explode("days").alias("date_key")).select(
        "date_key",
        year("date_key").cast("long").alias("year"),
        month("date_key").cast("long").alias("month"),
        dayofmonth("date_key").cast("long").alias("day"),
        weekday_name("date_key").alias("day_name"),
    )


def build_fact_without_line_id(orders: DataFrame) -> DataFrame:
    """Build the fact table without ``order_line_id``, avoiding a global sort when the id is not needed."""
    return rename_to_fact_columns(orders).select(*_FACT_COLUMNS)


def shuffle_slim_fact(
    fact: DataFrame, shuffle: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``shuffle_without_derived_columns`` to lines that use the fact table's column names."""
    return shuffle_without_derived_columns(
        fact, shuffle, _LINE_COLUMN_RENAMES["order_date"], _LINE_COLUMN_RENAMES["price"]
    )


def fact_order_line(
    orders: DataFrame, row_count: int | None = None, **proxy_dfs: DataFrame
) -> DataFrame:
    """Build the fact table from all cleaned order lines, including faulty and cancelled ones.

    Lines are numbered from 1 in ``LINE_SORT_COLUMNS`` order, nulls last. To compute prices only once, pass unpriced
    lines as the ``sample`` and ``keys`` arguments of ``number_rows``, along with an approximate ``row_count``.
    """
    proxy_dfs = {
        arg_name: rename_to_fact_columns(lines) for arg_name, lines in proxy_dfs.items()
    }
    add_line_ids = partial(
        number_rows,
        order=LINE_SORT_COLUMNS,
        name="order_line_id",
        row_count=row_count,
        **proxy_dfs
    )
    return shuffle_slim_fact(build_fact_without_line_id(orders), add_line_ids).select(
        "order_line_id", *_FACT_COLUMNS
    )
