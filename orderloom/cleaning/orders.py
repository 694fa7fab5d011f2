"""Clean order lines: normalise, deduplicate, flag faults and convert prices to USD."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from orderloom.cleaning.faults import flag_and_join_products
from orderloom.cleaning.rates import convert_to_usd, with_usd_amounts
from orderloom.functions.dates import parse_order_time
from orderloom.functions.text import lower_trimmed, standard_id
from orderloom.operators.columns import with_column_once
from orderloom.operators.layout import SALT_COLUMN, KeyLayout
from orderloom.rules import DEFAULT_RULES, BusinessRules

# Key that identifies an order line in the change feed.
LINE_KEY = ("order_id", "prod_id")
LINE_COLUMNS = (
    "order_id",
    "cust_id",
    "prod_id",
    "order_ts",
    "order_date",
    "status",
    "quantity",
)
PRICED_LINE_COLUMNS = (
    *LINE_COLUMNS,
    "currency",
    "price",
    "rate_to_usd",
    "unit_price_usd",
    "revenue_usd",
    "is_faulty",
    "fault_reason",
    "is_valid_sale",
)
# When adjacent, these low-cardinality columns and the order id prefix compress as one byte sequence in a shuffled row.
_LOW_CARDINALITY_COLUMNS = (
    "quantity",
    "rate_to_usd",
    "is_valid_sale",
    "fault_reason",
    "currency",
    "status",
    "order_id",
)


def standardize_text(
    raw_orders: DataFrame, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Normalise ``order_id`` and ``status`` to their canonical form."""
    order_id = standard_id("order_id", rules.id_prefix, rules.id_width)
    return raw_orders.withColumns(
        {"order_id": order_id, "status": lower_trimmed("status")}
    )


def with_order_time(raw_orders: DataFrame) -> DataFrame:
    """Add ``order_ts``, null where the timestamp is unparseable. Skip parsing if the column already exists."""
    if "order_ts" in raw_orders.columns:
        return raw_orders
    return with_column_once(raw_orders, "order_ts", parse_order_time("order_date"))


def standardize_rows(
    raw_orders: DataFrame, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Standardise raw rows to ``LINE_COLUMNS``, followed by any extra columns.

    No row is dropped: ``order_ts`` and ``order_date`` are null where the timestamp is missing or unparseable.
    """
    extra_columns = [name for name in raw_orders.columns if name not in LINE_COLUMNS]
    parsed = with_order_time(raw_orders).withColumn(
        "order_date", col("order_ts").cast("date")
    )
    return standardize_text(parsed, rules).select(*LINE_COLUMNS, *extra_columns)


def standardize_dated_rows(
    raw_orders: DataFrame, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Return standardised rows with a valid timestamp, including duplicates."""
    return standardize_rows(raw_orders, rules).where(col("order_ts").isNotNull())


def undated_rows(raw_orders: DataFrame) -> DataFrame:
    """Return the raw rows rejected for a missing or unparseable timestamp."""
    return with_order_time(raw_orders).where(col("order_ts").isNull()).drop("order_ts")


def count_rows_per_day(raw_orders: DataFrame) -> DataFrame:
    """Return the ``row_count`` per ``order_date``, including duplicates and excluding undated rows.

    Rows are pre-aggregated by timestamp so that each distinct string is parsed at most once.
    """
    timestamp_counts = raw_orders.groupBy(
        "order_ts" if "order_ts" in raw_orders.columns else "order_date"
    ).count()
    by_day = (
        with_order_time(timestamp_counts)
        .dropna()
        .groupBy(col("order_ts").cast("date").alias("order_date"))
    )
    return by_day.agg(F.sum("count").alias("row_count"))


def plan_product_layout(raw_orders: DataFrame) -> KeyLayout:
    """Plan a partition layout that lets deduplication and the product join share a single shuffle."""
    return KeyLayout.of(raw_orders, "prod_id")


def normalize_order_lines(
    raw_orders: DataFrame,
    rules: BusinessRules = DEFAULT_RULES,
    layout: KeyLayout | None = None,
) -> DataFrame:
    """Return distinct dated lines. Deduplication follows normalisation, so ``A-7`` is a duplicate of ``A-007``.

    If ``layout`` is given, the salt column is kept for the next step. Otherwise a layout is computed eagerly.
    """
    standardized = (
        standardize_dated_rows(raw_orders, rules)
        .select(*LINE_COLUMNS)
        .drop("order_date")
    )
    lines = (layout or plan_product_layout(raw_orders)).distinct(standardized)
    lines = lines.withColumn("order_date", col("order_ts").cast("date")).select(
        *LINE_COLUMNS, SALT_COLUMN
    )
    return lines if layout else lines.drop(SALT_COLUMN)


def price_lines(
    lines: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    rates: DataFrame,
    rules: BusinessRules = DEFAULT_RULES,
    layout: KeyLayout | None = None,
) -> DataFrame:
    """Flag normalised lines and price them in USD using the clean products and rates. Extra columns come last.

    Faulty lines are kept. A product listed twice yields two priced lines, and a line without a price or rate has null
    amounts but can still be a valid sale. Lines normalised with a product ``layout`` keep that partitioning.
    """
    extra_columns = [
        name
        for name in lines.columns
        if name not in (*PRICED_LINE_COLUMNS, SALT_COLUMN)
    ]
    prices = products.select("prod_id", "price", "currency")
    flagged = flag_and_join_products(
        lines, customers, prices, rules.sale_statuses, layout
    )
    return convert_to_usd(flagged, rates).select(*PRICED_LINE_COLUMNS, *extra_columns)


def shuffle_without_derived_columns(
    lines: DataFrame,
    shuffle: Callable[[DataFrame], DataFrame],
    date_col: str = "order_date",
    price_col: str = "price",
) -> DataFrame:
    """Drop the derived columns from priced lines, apply ``shuffle``, then recompute them.

    USD amounts compress poorly, so they cost far more to shuffle than to recompute. ``shuffle`` can read
    ``date_col``, and any columns it adds come last.
    """
    pruned = lines.drop("unit_price_usd", "revenue_usd", "is_faulty")
    shuffled = shuffle(
        pruned.select(
            *pruned.drop(*_LOW_CARDINALITY_COLUMNS).columns, *_LOW_CARDINALITY_COLUMNS
        )
    )
    restored = with_usd_amounts(shuffled, price_col).withColumns(
        {
            date_col: col("order_ts").cast("date"),
            "is_faulty": col("fault_reason").isNotNull(),
        }
    )
    return restored.select(*lines.columns, *shuffled.drop(*lines.columns).columns)
