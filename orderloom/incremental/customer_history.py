"""Incremental maintenance of an SCD Type 2 customer dimension from out-of-order snapshots.

A late snapshot can split, shift or remove versions, or turn a previously redundant snapshot into a change. The store
therefore keeps each customer's daily updates alongside their versions, and a merge rebuilds only changed customers.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, inline, isnull, struct, when

from orderloom.model.history import build_versions, combine_updates, daily_updates
from orderloom.operators.joins import bitmap_semi_join
from orderloom.sources.scratch import materialize, working_space
from orderloom.sources.store import TableStore

DAILY_UPDATES = "daily_updates"
VERSIONS = "versions"


def _group_versions_by_customer(updates: DataFrame) -> DataFrame:
    """Collect each customer's versions (at most one per day) into one row, so a single upsert replaces them all."""
    versions = build_versions(updates)
    version = struct(*versions.drop("customer_id").columns)
    return versions.groupBy("customer_id").agg(collect_list(version).alias("versions"))


def store_history(store: TableStore, raw_customers: DataFrame) -> None:
    """Create the history tables from the initial snapshots."""
    with store.transaction() as txn:
        txn.create(DAILY_UPDATES, daily_updates(raw_customers))
        txn.create(VERSIONS, _group_versions_by_customer(txn.read(DAILY_UPDATES)))


@working_space()
def merge_snapshots(store: TableStore, raw_customers: DataFrame) -> None:
    """Merge a batch of snapshots with any dates into the history. Skips the commit if nothing changed."""
    incoming = materialize(daily_updates(raw_customers), "offered")
    existing = materialize(
        bitmap_semi_join(store.read(DAILY_UPDATES), incoming, "customer_id"), "known"
    )
    merged = materialize(combine_updates(existing.unionByName(incoming)), "merged")
    changes = materialize(merged.subtract(existing), "news")
    if not changes.isEmpty():
        affected_updates = bitmap_semi_join(merged, changes, "customer_id")
        with store.transaction() as txn:
            txn.append(DAILY_UPDATES, changes)
            txn.upsert(
                VERSIONS, ["customer_id"], _group_versions_by_customer(affected_updates)
            )


def read_history(store: TableStore) -> DataFrame:
    """Return all stored versions, both closed and current."""
    return store.read(VERSIONS).select("customer_id", inline("versions"))


def compare_versions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return ``after`` with an ``action`` of 'kept', 'changed' or 'inserted', matching on customer and ``valid_from``."""
    join_keys = ["customer_id", "valid_from"]
    version = struct(*after.columns)
    action = (
        when(isnull("former"), "inserted")
        .when(col("former") == version, "kept")
        .otherwise("changed")
    )
    joined = after.join(
        before.select(*join_keys, version.alias("former")), join_keys, "left"
    )
    return joined.select(*after.columns, action.alias("action"))
