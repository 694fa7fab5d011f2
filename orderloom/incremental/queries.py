"""Entry points that run the incremental jobs on the raw Parquet tables in ``data_dir``.

Each job keeps its tables in its own store at ``out_dir``. The first call performs the initial load; later calls
with the same directory apply only new data.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from orderloom.cleaning.layer import clean_feeds
from orderloom.cleaning.orders import normalize_order_lines
from orderloom.cleaning.queries import clean_products
from orderloom.cleaning.rates import clean_rates
from orderloom.functions.dates import parse_snapshot_day
from orderloom.incremental import customer_history, landing, quarantine, rates, statuses
from orderloom.model.views import ModelViews
from orderloom.sources.store import TableStore
from orderloom.sources.tables import read_raw_tables, read_table

_INITIAL_HISTORY = "starting_history"


def land_order_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load landed order files into the raw table, deduplicated by content, and return the load log."""
    store = TableStore(spark, out_dir)
    landing.land_order_files(store, read_table(spark, data_dir, "order_files"))
    return store.read(landing.LOAD_LOG).drop("landed_at", "digest")


def _merge_and_read_rates(store: TableStore, data_dir: str) -> DataFrame:
    if rates.RATES not in store:
        rates.store_rates(
            store, clean_rates(read_table(store.spark, data_dir, "raw_rates"))
        )
    rates.merge_rate_files(store, read_table(store.spark, data_dir, "rate_files"))
    return store.read(rates.RATES)


def merge_rate_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge landed rate files into the stored rates, and return all rates with their source file IDs."""
    return _merge_and_read_rates(TableStore(spark, out_dir), data_dir)


def merge_customer_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = date(2024, 10, 1),
) -> DataFrame:
    """Merge snapshots dated on or after ``cutoff`` into the earlier history, and return each version with its action."""
    store = TableStore(spark, out_dir)
    snapshots = read_table(spark, data_dir, "raw_customers")
    is_before_cutoff = parse_snapshot_day("created_at") < cutoff
    if customer_history.VERSIONS not in store:
        customer_history.store_history(store, snapshots.where(is_before_cutoff))
    customer_history.merge_snapshots(store, snapshots.where(~is_before_cutoff))
    action = when(col("valid_from") >= cutoff, "inserted").when(
        col("valid_to") >= cutoff, "closed"
    )
    return customer_history.read_history(store).withColumn(
        "action", action.otherwise("kept")
    )


def _init_history_store(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> TableStore:
    store = TableStore(spark, out_dir)
    if customer_history.VERSIONS not in store:
        customer_history.store_history(
            store, read_table(spark, data_dir, "raw_customers")
        )
    return store


def merge_late_customer_snapshots(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = date(2025, 2, 1),
) -> DataFrame:
    """Merge snapshots delivered before ``cutoff``, then the rest, and return each version with its action."""
    store = _init_history_store(spark, data_dir, out_dir)
    if _INITIAL_HISTORY not in store:
        with store.transaction() as txn:
            txn.create(_INITIAL_HISTORY, customer_history.read_history(store))
    deliveries = read_table(spark, data_dir, "customer_deliveries")
    is_before_cutoff = (col("delivered_at").cast("date") < cutoff).eqNullSafe(True)
    for batch_filter in (is_before_cutoff, ~is_before_cutoff):
        customer_history.merge_snapshots(store, deliveries.where(batch_filter))
    return customer_history.compare_versions(
        store.read(_INITIAL_HISTORY), customer_history.read_history(store)
    )


def backfill_status_at_order(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge delivered snapshots, backfill the customer status on stored sales, and report the reclassified revenue."""
    store = _init_history_store(spark, data_dir, out_dir)
    if statuses.SALES not in store:
        statuses.store_sales(
            store,
            ModelViews.open(spark, data_dir).priced_lines,
            customer_history.read_history(store),
        )
    deliveries = read_table(spark, data_dir, "customer_deliveries")
    customer_history.merge_snapshots(store, deliveries)
    customers = deliveries.select(col("cust_id").alias("customer_id"))
    return statuses.backfill_statuses(
        store, customer_history.read_history(store), customers
    )


def quarantine_faulty_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split the order lines into an accepted table and a quarantine table, and return the latter."""
    store = TableStore(spark, out_dir)
    feeds = read_raw_tables(spark, data_dir)
    quarantine.quarantine_lines(store, feeds.orders, feeds.customers, feeds.products)
    return store.read(quarantine.QUARANTINE)


def release_quarantined_lines(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = date(2024, 7, 1),
) -> DataFrame:
    """Load orders using customers known before ``cutoff``, then revalidate quarantined lines against all customers."""
    store = TableStore(spark, out_dir)
    feeds = read_raw_tables(spark, data_dir)
    if quarantine.QUARANTINE not in store:
        initial_customers = feeds.customers.where(
            parse_snapshot_day("created_at") < cutoff
        )
        quarantine.quarantine_lines(
            store, feeds.orders, initial_customers, feeds.products
        )
    return quarantine.release_lines(store, feeds.customers, feeds.products)
