"""Ingestion of late-arriving exchange rates and repricing of the affected order dates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from orderloom.cleaning.rates import (
    RATE_KEY,
    convert_to_usd,
    parse_dated_quotes,
    with_effective_rate,
)
from orderloom.functions.money import total_usd
from orderloom.incremental.deliveries import PRICED_LINES
from orderloom.operators.joins import lookup
from orderloom.sources.landed import parse_rate_files
from orderloom.sources.scratch import materialize
from orderloom.sources.store import TableStore, collect_distinct_dates

RATES = "rates"


def store_rates(store: TableStore, rates: DataFrame) -> None:
    """Create the rates table from the cleaned rates, with a null ``file_id``."""
    with store.transaction() as txn:
        txn.create(RATES, rates.withColumn("file_id", lit(None).cast("long")))


def merge_rate_files(store: TableStore, files: DataFrame) -> None:
    """Insert the earliest landed quote for each date and currency without a rate. Existing rates are never updated."""
    quotes = parse_dated_quotes(
        parse_rate_files(files.select("file_id", "landed_at", "body"))
    )
    first_quote = F.min(struct("landed_at", "file_id", "src_pos", "conversion"))
    incoming = quotes.groupBy(*RATE_KEY).agg(
        first_quote["conversion"].alias("rate_to_usd"),
        first_quote["file_id"].alias("file_id"),
    )
    new_rates = materialize(
        lookup(incoming, store.read(RATES), RATE_KEY, "left_anti", null_safe=True),
        "new-rates",
    )
    if not new_rates.isEmpty():
        with store.transaction() as txn:
            txn.append(RATES, new_rates)


def backfill_rates(store: TableStore, rates: DataFrame) -> DataFrame:
    """Reprice the stored lines with ``rates``, and report each order date and currency whose rate changed.

    Affected date partitions are identified by scanning only two data columns, and only those partitions are rewritten.
    """
    old_columns = {"old_rate": col("rate_to_usd"), "old_revenue": col("revenue_usd")}
    has_changed = ~col("old_rate").eqNullSafe(col("rate_to_usd"))
    applied_rates = (
        store.read(PRICED_LINES)
        .withColumns(old_columns)
        .select("order_date", "currency", "old_rate")
        .distinct()
    )
    affected_dates = collect_distinct_dates(
        with_effective_rate(applied_rates, rates).where(has_changed), "order_date"
    )

    existing = store.read(PRICED_LINES, affected_dates)
    repriced = convert_to_usd(existing.withColumns(old_columns), rates)
    if affected_dates:
        with store.transaction() as txn:
            txn.overwrite_partitions(
                PRICED_LINES, repriced.select(existing.columns), affected_dates
            )
    return (
        repriced.where(has_changed)
        .groupBy(
            "order_date", "currency", "old_rate", col("rate_to_usd").alias("new_rate")
        )
        .agg(
            count("*").alias("line_count"),
            total_usd("old_revenue", col("is_valid_sale")).alias("old_revenue_usd"),
            total_usd("revenue_usd", col("is_valid_sale")).alias("new_revenue_usd"),
        )
    )
