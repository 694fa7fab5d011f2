"""Tests for atomic multi-table transactions in TableStore."""

from datetime import date

import pytest

from orderloom.sources.store import COMPACTION_FOLDER_THRESHOLD, TableStore
from tests.support import make_df, rows

MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)
FRIDAY = date(2024, 1, 5)


def dated(spark, *records):
    return make_df(spark, "day date, id bigint", records)


@pytest.fixture
def store(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    with store.transaction() as txn:
        txn.create(
            "lines",
            dated(spark, (MONDAY, 1), (MONDAY, 2), (TUESDAY, 3)),
            partition_by="day",
        )
    return store


def test_failed_transaction_rolls_back_all_tables(spark, store):
    with pytest.raises(ConnectionError), store.transaction() as txn:
        txn.overwrite("lines", dated(spark, (FRIDAY, 9)))
        txn.append("log", dated(spark, (FRIDAY, 9)))
        raise ConnectionError
    for reader in (store, TableStore(spark, store.root)):
        assert sorted(rows(reader.read("lines"), "id")) == [(1,), (2,), (3,)]
        assert "log" not in reader


def test_merge_rewrites_only_affected_partitions_and_drops_empty_ones(spark, store):
    original_df = store.read("lines")
    original_folders = store.live_folders()
    with store.transaction() as txn:
        affected_days = txn.merge(
            "lines",
            ["id"],
            remove=dated(spark, (TUESDAY, 3)),
            insert=dated(spark, (FRIDAY, 3)),
        )
    assert affected_days == [TUESDAY, FRIDAY]
    assert sorted(rows(TableStore(spark, store.root).read("lines"))) == [
        (MONDAY, 1),
        (MONDAY, 2),
        (FRIDAY, 3),
    ]
    assert [
        folder.rsplit("/", 1)[1] for folder in original_folders & store.live_folders()
    ] == ["day=2024-01-01"]
    assert (TUESDAY, 3) in rows(original_df)


def test_read_scans_only_requested_partitions(store):
    assert len(store.read("lines", [TUESDAY]).inputFiles()) == 1
    assert store.read("lines", [FRIDAY]).isEmpty()


def test_compaction_preserves_rows_and_leaves_one_folder_per_partition(spark, store):
    with store.transaction() as txn:
        txn.append("lines", dated(spark, (MONDAY, 4)))
        txn.compact("lines")
    assert sorted(rows(store.read("lines"), "id")) == [(1,), (2,), (3,), (4,)]
    assert len(store.live_folders()) == 2


def test_create_raises_if_table_exists(spark, store):
    with pytest.raises(ValueError, match="already exists"), store.transaction() as txn:
        txn.create("lines", dated(spark))


def test_conflicting_commit_from_stale_writer_is_rejected(spark, store):
    stale_store = TableStore(spark, store.root)
    with store.transaction() as txn:
        txn.append("lines", dated(spark, (FRIDAY, 4)))
    with pytest.raises(FileExistsError), stale_store.transaction() as txn:
        txn.append("lines", dated(spark, (FRIDAY, 5)))
    assert rows(TableStore(spark, store.root).read("lines", [FRIDAY])) == [(FRIDAY, 4)]


def test_upserts_keep_latest_row_per_key_across_compaction(spark, tmp_path):
    store, expected = TableStore(spark, tmp_path), {}
    for step in range(COMPACTION_FOLDER_THRESHOLD + 1):
        changes = {None: step, step // 2: step}
        expected |= changes
        with store.transaction() as txn:
            txn.upsert(
                "latest",
                ["key"],
                make_df(spark, "key bigint, step bigint", changes.items()),
            )
    assert len(store.live_folders()) == 2
    assert sorted(rows(store.read("latest")), key=str) == sorted(
        expected.items(), key=str
    )


def test_folders_expire_only_when_unreferenced_by_retained_versions(spark, tmp_path):
    store = TableStore(spark, tmp_path / "expiring")
    days = [date(2024, 1, 1), date(2024, 1, 2)]
    lines_df = make_df(spark, "id bigint, day date", list(enumerate(days)))
    with store.transaction() as txn:
        txn.create("lines", lines_df, partition_by="day")
        txn.create("totals", lines_df)
    v1_folders = store.live_folders()
    with store.transaction() as txn:
        txn.overwrite_partitions("lines", lines_df.where("id = 1"), days[1:])
        txn.overwrite("totals", lines_df)
        assert store.expired_folders(1) == set()
    assert store.expired_folders(2) == set()
    assert (
        store.expired_folders(1) == v1_folders - store.live_folders()
        and len(v1_folders - store.live_folders()) == 2
    )
