"""Validation rules for order lines, and filters that select the lines used by the metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from orderloom.operators.joins import lookup, flag_key_exists
from orderloom.operators.layout import KeyLayout

# Maps each rule's flag column to its reported reason, highest priority first.
FAULT_REASONS = {
    "unknown_product": "prod_id not in product table",
    "unknown_customer": "cust_id not in customer table",
    "bad_quantity": "non-integer or zero quantity",
    "missing_customer": "missing cust_id",
}

# Standard statuses in lifecycle order. Sale statuses count as revenue; cancelled is neither revenue nor activity.
ORDER_STATUSES = ("created", "paid", "shipped", "cancelled")
SALE_STATUSES = ("paid", "shipped")
CANCELLED = "cancelled"


def fault_rules(customer_exists: Column, product_exists: Column) -> dict[str, Column]:
    """Return a never-null predicate for each flag in ``FAULT_REASONS``, given whether a line's foreign keys exist."""
    quantity = col("quantity")
    return {
        "unknown_product": ~product_exists,
        "unknown_customer": col("cust_id").isNotNull() & ~customer_exists,
        "bad_quantity": ~(quantity.isNotNull() & (quantity > 0) & (quantity % 1 == 0)),
        "missing_customer": col("cust_id").isNull(),
    }


def flag_and_join_products(
    lines: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    sale_statuses: Sequence[str] = SALE_STATUSES,
    layout: KeyLayout | None = None,
) -> DataFrame:
    """Flag faulty lines and add the non-key columns of ``products`` in the same join.

    Each line yields one row per matching product row, or one row with nulls if unmatched. Lines already partitioned
    by a product ``layout`` are joined without being reshuffled.
    """
    products = products.withColumn("_product", lit(True))
    with_products = (
        layout.lookup(lines, products) if layout else lookup(lines, products, "prod_id")
    )
    joined = flag_key_exists(with_products, customers, "cust_id", "_customer")
    flagged = joined.withColumns(
        fault_rules(col("_customer"), col("_product").isNotNull())
    )

    is_faulty = expr(" OR ".join(FAULT_REASONS))
    has_sale_status = coalesce(col("status").isin(*sale_statuses), lit(False))
    validation_columns = {
        "is_faulty": is_faulty,
        "fault_reason": coalesce(*fault_reason_columns()),
        "is_valid_sale": ~is_faulty & has_sale_status,
    }
    return flagged.drop("_customer", "_product").withColumns(validation_columns)


def flag_faults(
    lines: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    sale_statuses: Sequence[str] = SALE_STATUSES,
    layout: KeyLayout | None = None,
) -> DataFrame:
    """Add the four rule flags, ``is_faulty``, ``fault_reason`` and ``is_valid_sale``. No line is dropped or duplicated.

    Only the ids of ``customers`` and ``products`` are read, so either may be raw or clean.
    """
    return flag_and_join_products(
        lines, customers, products.select("prod_id").distinct(), sale_statuses, layout
    )


def flag_distinct_rows(
    df: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    *columns: str,
    stand_in: DataFrame | None = None
) -> DataFrame:
    """Flag the distinct combinations of ``columns`` and the rule input columns, for callers that ignore duplicates.

    Deduplication precedes the joins because duplicates compress so well that Spark would not detect the partition skew.
    Key statistics are computed eagerly. If ``df`` is expensive, pass the raw rows as ``stand_in`` to profile instead.
    """
    rule_columns = ("cust_id", "prod_id", "quantity", "status")
    layout = KeyLayout.of(
        (df if stand_in is None else stand_in).select(*rule_columns), "prod_id"
    )
    return flag_faults(
        layout.distinct(df.select(*rule_columns, *columns)),
        customers,
        products,
        layout=layout,
    )


def fault_reason_columns() -> list[Column]:
    """Return one expression per rule, in priority order: its reason if the line's flag is set, otherwise null."""
    return [when(col(flag), reason) for flag, reason in FAULT_REASONS.items()]


def filter_valid_lines(lines: DataFrame) -> DataFrame:
    """Return lines that pass all validation rules, regardless of status."""
    return lines.where(~col("is_faulty"))


def valid_sales(lines: DataFrame) -> DataFrame:
    """Return lines that count as revenue: valid, and paid or shipped."""
    return lines.where(col("is_valid_sale"))


def activity(lines: DataFrame) -> DataFrame:
    """Return lines that count as customer activity: valid, with a non-null status other than 'cancelled'."""
    return filter_valid_lines(lines).where(col("status") != CANCELLED)


def filter_exception_lines(lines: DataFrame) -> DataFrame:
    """Return faulty or cancelled lines for manual review."""
    return lines.where(col("is_faulty") | (col("status") == CANCELLED))
