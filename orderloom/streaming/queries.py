"""Streaming jobs that read the raw Parquet tables in ``data_dir``.

Each job processes the available files, stops, and returns its output table. Checkpoints and tables are kept in a
dedicated store at ``out_dir``, so a later call with the same directory reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderloom.cleaning.queries import clean_customers, clean_products
from orderloom.cleaning.rates import clean_rates
from orderloom.quality.order_audits import DEFAULT_ALERT_SHARE
from orderloom.sources.scratch import materialize, working_space
from orderloom.sources.store import TableStore
from orderloom.sources.tables import read_table, stream_table
from orderloom.streaming import fulfilment, ingest, live_metrics


def _await_and_stop(*queries: StreamingQuery) -> None:
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def _materialize_distinct_ids(
    spark: SparkSession, data_dir: str, table_name: str, id_column: str
) -> DataFrame:
    """Materialize the distinct ids of a static table to avoid recomputing them in every micro-batch."""
    return materialize(
        read_table(spark, data_dir, table_name).select(id_column).distinct(), table_name
    )


def _load_master_data(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    customers = _materialize_distinct_ids(spark, data_dir, "raw_customers", "cust_id")
    return customers, _materialize_distinct_ids(
        spark, data_dir, "raw_products", "prod_id"
    )


@working_space()
def stream_order_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest order files as they land, and count each file's records by outcome."""
    store = TableStore(spark, out_dir)
    files = stream_table(spark, data_dir, "order_files")
    _await_and_stop(
        ingest.ingest_order_files(files, *_load_master_data(spark, data_dir), store)
    )
    return ingest.outcomes_by_file(store)


def stream_dedupe_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append each distinct normalised order line exactly once."""
    store = TableStore(spark, out_dir)
    raw_orders = stream_table(spark, data_dir, "raw_orders")
    _await_and_stop(
        ingest.append_distinct_lines(raw_orders, store),
        ingest.quarantine_undated_rows(raw_orders, store),
    )
    return store.read(ingest.DISTINCT_LINES)


def stream_upsert_order_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the latest state of each order line from the change feed."""
    store = TableStore(spark, out_dir)
    deliveries = stream_table(spark, data_dir, "order_deliveries")
    _await_and_stop(
        ingest.upsert_order_lines(deliveries, store),
        ingest.quarantine_rejected_deliveries(deliveries, store),
    )
    return store.read(ingest.CURRENT_LINES).drop("delivered_at")


def stream_latest_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the customer dimension from snapshots that arrive out of order."""
    store = TableStore(spark, out_dir)
    _await_and_stop(
        ingest.upsert_customers(stream_table(spark, data_dir, "raw_customers"), store)
    )
    return store.read(ingest.CURRENT_CUSTOMERS)


@working_space()
def stream_daily_active_users(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally count daily active users by region."""
    store = TableStore(spark, out_dir)
    customers = materialize(
        clean_customers(spark, data_dir).select("cust_id", "region"), "customers"
    )
    products = _materialize_distinct_ids(spark, data_dir, "raw_products", "prod_id")
    _await_and_stop(
        live_metrics.count_active_users(
            stream_table(spark, data_dir, "raw_orders"), customers, products, store
        )
    )
    return store.read(live_metrics.ACTIVE_USERS)


@working_space()
def stream_hourly_revenue(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally aggregate valid revenue by hour and currency."""
    store = TableStore(spark, out_dir)
    raw_orders = stream_table(spark, data_dir, "raw_orders")
    customers = _materialize_distinct_ids(spark, data_dir, "raw_customers", "cust_id")
    products = materialize(
        clean_products(spark, data_dir).select("prod_id", "price", "currency"),
        "products",
    )
    rates = materialize(clean_rates(read_table(spark, data_dir, "raw_rates")), "rates")
    _await_and_stop(
        live_metrics.aggregate_hourly_revenue(
            raw_orders, customers, products, rates, store
        )
    )
    return live_metrics.read_hourly_revenue(store)


@working_space()
def stream_reject_rate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    alert_share: float = DEFAULT_ALERT_SHARE,
) -> DataFrame:
    """Monitor the change feed's reject rate over sliding windows."""
    store = TableStore(spark, out_dir)
    deliveries = stream_table(spark, data_dir, "order_deliveries")
    _await_and_stop(
        live_metrics.monitor_reject_rate(
            deliveries, *_load_master_data(spark, data_dir), store, alert_share
        )
    )
    return live_metrics.with_reject_rate(
        store.read(live_metrics.REJECT_COUNTS), alert_share
    )


def stream_paid_to_shipped(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    within_hours: int = 72,
) -> DataFrame:
    """Incrementally match payments to shipments. A null ``shipped_at`` marks a line not shipped in time."""
    store = TableStore(spark, out_dir)
    _await_and_stop(
        fulfilment.track_shipments(
            stream_table(spark, data_dir, "order_deliveries"), store, within_hours
        )
    )
    return store.read(fulfilment.PAYMENTS)
