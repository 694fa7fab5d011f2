"""Ingestion of landed order files, deduplicated by content, into an append-only raw table and then priced lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, min_by, sha2, struct, when

from orderloom.cleaning.orders import LINE_KEY, price_lines
from orderloom.functions.text import empty_to_null
from orderloom.incremental.deliveries import (
    PRICED_LINES,
    not_yet_applied,
    rejected_deliveries,
    winning_deliveries,
)
from orderloom.operators.joins import lookup
from orderloom.sources.landed import malformed_records, parse_order_files
from orderloom.sources.scratch import materialize, working_space
from orderloom.sources.store import TableStore

RAW_RECORDS = "raw_records"
MALFORMED_RECORDS = "malformed_records"
LOAD_LOG = "load_log"
PRICED_FILES = "priced_files"
UNUSABLE_RECORDS = "unusable_records"

# Ordering columns that determine the latest record for an order line.
_RECORD_VERSION = ("landed_at", "file_id", "line_no")


def _classify_new_files(new_files: DataFrame, load_log: DataFrame | None) -> DataFrame:
    """Add each new file's load outcome. A digest's original is the file already loaded, or else the earliest to land."""
    candidates = new_files.withColumn("is_new", lit(True))
    if load_log is not None:
        loaded_files = load_log.where(col("outcome") == "loaded")
        candidates = candidates.unionByName(
            loaded_files.select(*new_files.columns, lit(False).alias("is_new"))
        )
    original_file_id = min_by("file_id", struct("is_new", "landed_at", "file_id"))
    is_duplicate = col("original") != col("file_id")
    return lookup(
        new_files,
        candidates.groupBy("digest").agg(original_file_id.alias("original")),
        "digest",
    ).select(
        *new_files.columns,
        when(col("digest").isNull(), "empty")
        .when(is_duplicate, "duplicate")
        .otherwise("loaded")
        .alias("outcome"),
        when(is_duplicate, col("original")).alias("duplicate_of"),
    )


@working_space()
def land_order_files(store: TableStore, files: DataFrame) -> None:
    """Append records from files with new content, and log each file's outcome.

    Files are deduplicated by the SHA-256 digest of their body, regardless of name, and the earliest to land is
    loaded. Files already in the load log are skipped. Raw records, malformed records and the log are committed in
    one transaction.
    """
    load_log = store.read(LOAD_LOG) if LOAD_LOG in store else None
    incoming = files.select(
        "file_id",
        "file_name",
        "landed_at",
        sha2(empty_to_null("body"), 256).alias("digest"),
    )
    new_files = materialize(
        (
            incoming
            if load_log is None
            else incoming.join(load_log, "file_id", "left_anti")
        ),
        "new-files",
    )
    if load_log is not None and new_files.isEmpty():
        return
    outcomes = _classify_new_files(new_files, load_log)
    files_to_load = files.join(
        outcomes.where(col("outcome") == "loaded"), "file_id", "left_semi"
    )
    records = materialize(parse_order_files(files_to_load), "records")
    row_counts = records.groupBy("file_id").agg(
        count_if(col("error").isNull()).alias("rows_loaded"),
        count("error").alias("rows_rejected"),
    )
    with store.transaction() as txn:
        txn.append(
            RAW_RECORDS, records.where(col("error").isNull()).drop("error", "text")
        )
        txn.append(MALFORMED_RECORDS, malformed_records(records))
        txn.append(
            LOAD_LOG,
            outcomes.join(row_counts, "file_id", "left").fillna(
                {"rows_loaded": 0, "rows_rejected": 0}
            ),
        )


@working_space()
def price_landed_records(
    store: TableStore, customers: DataFrame, products: DataFrame, rates: DataFrame
) -> None:
    """Upsert records from loaded but unpriced files into the priced lines table, partitioned by order date.

    The latest record per order and product replaces the whole row and keeps its ``landed_at``, ``file_id`` and
    ``line_no``. Records without an order ID, product or parseable timestamp go to the unusable records table.
    """
    is_incremental = PRICED_FILES in store
    files = (
        store.read(LOAD_LOG)
        .where(col("outcome") == "loaded")
        .select("file_id", "landed_at")
    )
    files = materialize(
        (
            files.join(store.read(PRICED_FILES), "file_id", "left_anti")
            if is_incremental
            else files
        ),
        "files",
    )
    if is_incremental and files.isEmpty():
        return
    records = lookup(store.read(RAW_RECORDS), files, "file_id", "inner")
    latest_records = materialize(
        winning_deliveries(records, _RECORD_VERSION), "winners"
    )
    if is_incremental:
        latest_records = not_yet_applied(
            latest_records, store.read(PRICED_LINES), _RECORD_VERSION
        )
    priced = price_lines(latest_records, customers, products, rates)
    with store.transaction() as txn:
        txn.append(PRICED_FILES, files)
        txn.append(UNUSABLE_RECORDS, rejected_deliveries(records))
        if is_incremental:
            priced = materialize(priced, "priced")
            matched = lookup(
                txn.read(PRICED_LINES), priced.select(*LINE_KEY), LINE_KEY, "left_semi"
            )
            replaced_keys = materialize(
                matched.select(*LINE_KEY, "order_date"), "replaced"
            )
            txn.merge(PRICED_LINES, LINE_KEY, remove=replaced_keys, insert=priced)
        else:
            txn.create(PRICED_LINES, priced, partition_by="order_date")
