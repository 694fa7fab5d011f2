"""Tests that streaming results match batch results regardless of arrival order, micro-batch boundaries or failures."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from orderloom.cleaning.orders import undated_rows
from orderloom.sources.store import TableStore
from orderloom.sources.tables import read_table, stream_table
from orderloom.streaming import ingest, live_metrics, queries
from tests.support import (
    add_file,
    assert_matches_sql_definition,
    bag,
    failing_commits,
    make_df,
    rows,
    write_tables,
)


def remove_last_checkpoint_commit(out_dir):
    """Simulate a crash after the last micro-batch's output is written but before its checkpoint commit."""
    for commits_dir in out_dir.glob("_progress/*/commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def test_batch_that_fails_before_commit_is_reprocessed_on_restart(
    spark, awkward_dir, tmp_path
):
    with failing_commits(), pytest.raises(StreamingQueryException):
        queries.stream_dedupe_orders(spark, awkward_dir, tmp_path)
    assert_matches_sql_definition(
        queries.stream_dedupe_orders(spark, awkward_dir, tmp_path),
        "normalize_order_lines",
        awkward_dir,
    )
    undated_df = spark.read.parquet(str(tmp_path / ingest.UNDATED_ROWS))
    assert bag(undated_df) == bag(
        undated_rows(read_table(spark, awkward_dir, "raw_orders"))
    )


def test_running_stream_ingests_new_files(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", raw_customers=[(1, "2/1/2024", "xb", None, None, None, "y")]
    )
    store = TableStore(spark, tmp_path / "out")
    query = ingest.upsert_customers(
        stream_table(spark, data_dir, "raw_customers"), store, every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        add_file(
            data_dir, "raw_customers", [(1, "1/1/2024", "xa", "north", None, None, "n")]
        )
        query.processAllAvailable()
    finally:
        query.stop()
    customers_df = store.read(ingest.CURRENT_CUSTOMERS)
    assert rows(customers_df, "country", "region", "is_active", "snapshot_count") == [
        ("XB", "north", True, 2)
    ]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_active_user_count_updates_after_each_micro_batch(spark, tmp_path):
    customers_df = make_df(
        spark, "cust_id bigint, region string", [(1, "north"), (2, "north")]
    )
    data_dir = write_tables(tmp_path / "data")
    store = TableStore(spark, tmp_path / "out")
    stream_df = stream_table(spark, data_dir, "raw_orders")
    products_df = make_df(spark, "prod_id bigint", [(10,)])
    query = live_metrics.count_active_users(
        stream_df, customers_df, products_df, store, every="100 milliseconds"
    )
    try:
        for cust_ids in ([1], [1, 2]):
            add_file(
                data_dir,
                "raw_orders",
                [
                    ("A-1", cust_id, "1/2/2024 9:00", 10, 1.0, "paid")
                    for cust_id in cust_ids
                ],
            )
            query.processAllAvailable()
            assert rows(
                store.read(live_metrics.ACTIVE_USERS), "daily_active_users"
            ) == [(len(cust_ids),)]
    finally:
        query.stop()
