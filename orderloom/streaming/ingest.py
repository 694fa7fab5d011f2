"""Streaming ingestion of order lines and customers into stored tables.

Each function that takes a stream starts a query and returns it. See ``write_stream_to_store`` for ``every``.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when
from pyspark.sql.streaming import StreamingQuery

from orderloom.cleaning.customers import clean_customers
from orderloom.cleaning.faults import flag_faults
from orderloom.cleaning.orders import (
    LINE_COLUMNS,
    LINE_KEY,
    standardize_dated_rows,
    standardize_rows,
    undated_rows,
)
from orderloom.incremental.deliveries import (
    REJECTED_DELIVERIES,
    rejected_deliveries,
    winning_deliveries,
)
from orderloom.incremental.quarantine import UNDATED_REASON
from orderloom.model.star import dim_customer
from orderloom.sources.landed import parse_order_files
from orderloom.sources.scratch import materialize
from orderloom.sources.store import TableStore, Transaction
from orderloom.streaming.runner import (
    first_seen,
    write_stream_to_parquet,
    write_stream_to_store,
)

ACCEPTED_RECORDS = "accepted_records"
REJECTED_RECORDS = "rejected_records"
DISTINCT_LINES = "distinct_lines"
UNDATED_ROWS = "undated_rows"
CURRENT_LINES = "current_lines"
CURRENT_CUSTOMERS = "dim_customer"

_OUTCOMES = ("malformed", "undated", "faulty", "accepted")


def ingest_order_files(
    files: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    store: TableStore,
    every: str | None = None,
) -> StreamingQuery:
    """Parse landed order files and append each record to the accepted or rejected table, without deduplicating.

    Each rejected record has an ``outcome`` ('malformed', 'undated' or 'faulty') and a rejection reason in ``cause``.
    """
    is_malformed = col("error").isNotNull()
    is_undated = col("order_ts").isNull()
    outcome = (
        when(is_malformed, "malformed")
        .when(is_undated, "undated")
        .when(col("is_faulty"), "faulty")
    )
    cause = coalesce("error", when(is_undated, UNDATED_REASON), "fault_reason")
    lineage_columns = ["file_id", "line_no"]

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        validated = flag_faults(batch_df, customers, products).select(
            *lineage_columns,
            *LINE_COLUMNS,
            outcome.alias("outcome"),
            cause.alias("cause"),
            "raw_order_date",
            "text",
        )
        validated = materialize(validated, "records", store.spark)
        txn.append(
            ACCEPTED_RECORDS,
            validated.where(col("outcome").isNull()).select(
                *lineage_columns, *LINE_COLUMNS
            ),
        )
        txn.append(REJECTED_RECORDS, validated.where(col("outcome").isNotNull()))

    records = standardize_rows(
        parse_order_files(files).withColumn("raw_order_date", col("order_date"))
    )
    return write_stream_to_store(records, store, process_batch, every)


def outcomes_by_file(store: TableStore) -> DataFrame:
    """Count records by outcome for each ingested file."""
    accepted = store.read(ACCEPTED_RECORDS).select(
        "file_id", lit("accepted").alias("outcome")
    )
    records = accepted.unionByName(
        store.read(REJECTED_RECORDS).select("file_id", "outcome")
    )
    counts = [
        count_if(col("outcome") == outcome).alias(f"{outcome}_rows")
        for outcome in _OUTCOMES
    ]
    return records.groupBy("file_id").agg(*counts)


def append_distinct_lines(
    raw_orders: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Append standardized order lines, dropping duplicates regardless of arrival time or raw formatting."""
    lines = first_seen(standardize_dated_rows(raw_orders).select(*LINE_COLUMNS))
    return write_stream_to_store(
        lines, store, lambda txn, batch_df: txn.append(DISTINCT_LINES, batch_df), every
    )


def quarantine_undated_rows(
    raw_orders: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Quarantine raw rows with a missing or unparseable timestamp in the ``UNDATED_ROWS`` Parquet folder."""
    return write_stream_to_parquet(undated_rows(raw_orders), store, UNDATED_ROWS, every)


def upsert_order_lines(
    deliveries: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest delivery per order and product. A redelivered stale change never overwrites a newer one."""

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        txn.upsert(CURRENT_LINES, LINE_KEY, batch_df)

    return write_stream_to_store(
        winning_deliveries(deliveries), store, process_batch, every
    )


def quarantine_rejected_deliveries(
    deliveries: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Quarantine deliveries without a valid order line key in the ``REJECTED_DELIVERIES`` Parquet folder."""
    return write_stream_to_parquet(
        rejected_deliveries(deliveries), store, REJECTED_DELIVERIES, every
    )


def upsert_customers(
    raw_customers: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Upsert the customer dimension. A late, older snapshot can fill missing values but never overwrites newer ones."""

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        txn.upsert(CURRENT_CUSTOMERS, ["customer_id"], batch_df)

    customers = dim_customer(
        clean_customers(raw_customers, count("*").alias("snapshot_count"))
    )
    return write_stream_to_store(customers, store, process_batch, every)
