"""Tests that incremental jobs match a full rebuild regardless of batching, replays or failures."""

import random
from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import dayofmonth
from orderloom.cleaning.orders import LINE_COLUMNS, normalize_order_lines
from orderloom.cleaning.queries import flag_order_faults
from orderloom.functions.dates import parse_snapshot_day
from orderloom.incremental import (
    customer_history,
    landing,
    quarantine,
    queries,
    statuses,
)
from orderloom.sources.store import TableStore
from orderloom.sources.tables import read_table
from tests.awkward_data import generate_dirty_tables
from tests.support import (
    assert_matches_sql_definition,
    bag,
    failing_commits,
    make_raw_df,
    rows,
    write_tables,
)
from tests.worked_examples import LATE_SNAPSHOTS


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, tmp_path)


def delivery(delivery_id, changed_hour, order_id, order_date, status):
    changed_at = datetime(2025, 1, 1, changed_hour)
    return (
        delivery_id,
        datetime(2025, 1, delivery_id),
        changed_at,
        order_id,
        1,
        order_date,
        10,
        1.0,
        status,
    )


def test_files_are_ingested_exactly_once_across_reruns_and_failed_commit(
    spark, store, awkward_dir
):
    files_df = read_table(spark, awkward_dir, "order_files")
    landing.land_order_files(store, files_df.where(dayofmonth("landed_at") == 1))
    with failing_commits(), pytest.raises(ConnectionError):
        landing.land_order_files(store, files_df)
    landing.land_order_files(store, files_df)
    landing.land_order_files(store, files_df)

    log_df = store.read(landing.LOAD_LOG)
    assert store.version == 2
    assert_matches_sql_definition(
        log_df.drop("landed_at", "digest"), "load_log", awkward_dir
    )
    stored_counts = (
        store.read(landing.RAW_RECORDS).count(),
        store.read(landing.MALFORMED_RECORDS).count(),
    )
    assert rows(log_df.agg(F.sum("rows_loaded"), F.sum("rows_rejected"))) == [
        stored_counts
    ]


def test_duplicate_file_is_detected_despite_earlier_timestamp(spark, store):
    body = "header\nA-1,1,,1,1,paid"
    landing.land_order_files(
        store,
        make_raw_df(spark, "order_files", [(2, "b.csv", datetime(2025, 1, 2), body)]),
    )
    landing.land_order_files(
        store,
        make_raw_df(spark, "order_files", [(1, "a.csv", datetime(2025, 1, 1), body)]),
    )
    assert dict(rows(store.read(landing.LOAD_LOG), "file_id", "duplicate_of")) == {
        1: 2,
        2: None,
    }
    assert store.read(landing.RAW_RECORDS).count() == 1


def test_incremental_history_merge_matches_full_rebuild(spark, store, awkward_dir):
    snapshots_df = read_table(spark, awkward_dir, "raw_customers")
    snapshot_date = parse_snapshot_day("created_at")
    replayed_df = snapshots_df.where(
        snapshot_date.between(date(2024, 1, 1), date(2024, 7, 1))
    )
    customer_history.store_history(
        store, snapshots_df.where(snapshot_date < date(2024, 1, 1))
    )
    for batch_df in (
        replayed_df,
        snapshots_df.where(snapshot_date > date(2024, 7, 1)),
        replayed_df,
    ):
        customer_history.merge_snapshots(store, batch_df)
    assert store.version == 3
    assert_matches_sql_definition(
        customer_history.read_history(store), "customer_history", awkward_dir
    )


def test_out_of_order_snapshots_with_same_day_correction_match_full_rebuild(
    spark, store, tmp_path
):
    snapshots = generate_dirty_tables()["raw_customers"]
    random.Random(3).shuffle(snapshots)
    updates = [("b", None), ("a", "y"), ("c", None)]
    same_day_rows = [
        (99, "3/1/2024", None, region, None, None, active) for region, active in updates
    ]
    batches = [
        make_raw_df(spark, "raw_customers", [*snapshots[i::3], same_day_rows[i]])
        for i in range(3)
    ]
    customer_history.store_history(store, batches[0])
    initial_history = bag(customer_history.read_history(store))
    with failing_commits(), pytest.raises(ConnectionError):
        customer_history.merge_snapshots(store, batches[1])
    assert (
        bag(customer_history.read_history(TableStore(spark, store.root)))
        == initial_history
    )
    for batch_df in batches[1:]:
        customer_history.merge_snapshots(store, batch_df)
    data_dir = write_tables(tmp_path / "all", raw_customers=snapshots + same_day_rows)
    assert_matches_sql_definition(
        customer_history.read_history(store), "customer_history", data_dir
    )


def test_status_backfill_is_idempotent(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", **LATE_SNAPSHOTS)
    assert not queries.backfill_status_at_order(
        spark, data_dir, tmp_path / "out"
    ).isEmpty()
    store = TableStore(spark, tmp_path / "out")
    assert sorted(rows(store.read(statuses.SALES), "order_id", "status_at_order")) == [
        ("A-001", "active"),
        ("A-002", "active"),
        ("A-003", "inactive"),
        ("A-004", "inactive"),
        ("A-005", "active"),
        ("A-006", "active"),
    ]
    assert queries.backfill_status_at_order(spark, data_dir, store.root).isEmpty()
    assert TableStore(spark, store.root).version == store.version


@pytest.mark.parametrize(
    "job", [queries.quarantine_faulty_lines, queries.release_quarantined_lines]
)
def test_each_line_is_accepted_or_quarantined_exactly_once(
    spark, awkward_dir, tmp_path, job
):
    for _ in range(2):
        job(spark, awkward_dir, tmp_path)
    store = TableStore(spark, tmp_path)
    valid_df = flag_order_faults(spark, awkward_dir).where("NOT is_faulty")
    assert bag(store.read(quarantine.ACCEPTED)) == bag(valid_df, *LINE_COLUMNS)
    assert_matches_sql_definition(
        store.read(quarantine.QUARANTINE), "quarantined_lines", awkward_dir
    )
