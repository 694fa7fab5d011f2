"""Tests that jobs minimize the order line data they shuffle and write."""

import gzip
import io
import re
from contextlib import redirect_stdout
from datetime import date
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, count_if, lit, spark_partition_id

from orderloom.cleaning.faults import valid_sales
from orderloom.cli import discover_queries
from orderloom.incremental.customer_history import read_history
from orderloom.incremental.statuses import SALES
from orderloom.metrics import standard
from orderloom.model.history import with_status_at_order
from orderloom.model.views import ModelViews
from orderloom.operators import joins
from orderloom.operators.candidates import split_by_bloom_filter
from orderloom.operators.ordering import number_rows
from orderloom.sources.scratch import materialize
from orderloom.sources.store import TableStore
from orderloom.sources.tables import read_table
from orderloom.sources.warehouse import Warehouse
from tests.support import bag, write_tables


@pytest.fixture
def written(monkeypatch):
    """Return a function that lists the DataFrames written so far to Parquet paths containing a given name."""
    writes = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, path, **options):
        writes.append((path, writer._df))
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    return lambda name: [df for path, df in writes if f"/{name}" in path]


@pytest.fixture
def nothing_looks_small(settings):
    """Keep broadcast joins enabled, but set the auto-broadcast threshold below the size of any table."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "1"})


def get_shuffles(df):
    """Return the input columns and partitioning of each shuffle in the DataFrame's plan."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    exchanges = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)\nArguments: (.*)", plan.getvalue()
    )
    return [
        (set(re.findall(r"(\w+)#", cols)), re.sub(r"#\d+L?", "", partitioning))
        for cols, partitioning in exchanges
    ]


def get_shuffle_partitionings(df, *required_cols):
    """Return the partitioning of each shuffle whose input includes all the given columns."""
    return [
        partitioning
        for cols, partitioning in get_shuffles(df)
        if cols >= set(required_cols)
    ]


def test_scratch_warehouse_and_store_tables_use_zstd(spark, tmp_path):
    store = TableStore(spark, tmp_path / "store")
    ids_df = spark.range(10, numPartitions=1)
    with store.transaction() as txn:
        txn.create("ids", ids_df)
    for df in (
        materialize(ids_df, "ids"),
        Warehouse(spark, tmp_path).write("clean", "ids", ids_df),
        store.read("ids"),
    ):
        (path,) = df.inputFiles()
        assert pq.read_metadata(path).row_group(0).column(0).compression == "ZSTD"


def test_export_writes_gzipped_csv_with_headers(spark, small_dir, tmp_path):
    df = discover_queries()["export_clean_layer"](spark, small_dir, tmp_path)
    part_files = (tmp_path / "export" / "clean_orders").glob("part-*.csv.gz")
    assert {
        gzip.decompress(path.read_bytes()).decode().splitlines()[0]
        for path in part_files
    } == {",".join(df.columns)}


def test_rate_join_does_not_shuffle_order_lines(spark, small_dir, nothing_looks_small):
    assert (
        get_shuffle_partitionings(
            discover_queries()["clean_orders"](spark, small_dir), "order_id", "_bucket"
        )
        == []
    )


@pytest.mark.parametrize(
    ("most_words", "most_candidates"), [(1_000_000, 1400), (2, 20_001)]
)
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, most_words, most_candidates
):
    monkeypatch.setattr("orderloom.operators.candidates._MOST_WORDS", most_words)
    ids_df = spark.range(-1, 20_000).selectExpr("nullif(id, -1) AS id")
    keys_df = spark.range(0, 20_000, 20).selectExpr("CAST(id AS INT) AS id")
    candidates, non_candidates = map(bag, split_by_bloom_filter(ids_df, keys_df))
    assert candidates + non_candidates == bag(ids_df)
    assert candidates >= bag(keys_df)
    assert len(candidates) <= most_candidates


def test_revise_processes_only_candidates_and_limits_files_per_partition(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("orderloom.sources.store._GATHER_AT_FILES", 1)
    store = TableStore(spark, tmp_path)
    day = date(2024, 1, 1)
    with store.transaction() as txn:
        txn.create("ids", spark.range(1000).withColumn("day", lit(day)), "day")
    for old_id in range(4):

        def replace_id(df, old_id=old_id):
            assert df.count() < 50
            return df.where(col("id") != old_id).union(
                spark.range(1).select(lit(1000 + old_id), lit(day))
            )

        with store.transaction() as txn:
            txn.revise("ids", [day], spark.range(old_id, old_id + 1), replace_id)
        assert len(store.read("ids").inputFiles()) <= 3
    assert bag(store.read("ids")) == {(row_id, day): 1 for row_id in range(4, 1004)}


def test_status_backfill_updates_stored_sales_without_intermediate_copy(
    spark, small_dir, tmp_path, written
):
    assert (
        discover_queries()["backfill_status_at_order"](
            spark, small_dir, tmp_path
        ).count()
        > 0
    )
    assert len([df for df in written("") if "order_id" in df.columns]) == 2
    assert get_shuffle_partitionings(written(SALES)[0], "revenue_usd") == []
    store = TableStore(spark, tmp_path)
    sales_df = valid_sales(ModelViews.open(spark, small_dir).priced_lines)
    assert bag(store.read(SALES).drop("month")) == bag(
        with_status_at_order(sales_df, read_history(store))
    )


def test_duplicate_report_partitions_lines_by_order_id(spark, small_dir):
    (partitioning,) = get_shuffle_partitionings(
        standard.count_raw_rows(read_table(spark, small_dir, "raw_orders")), "order_id"
    )
    assert partitioning.startswith("hashpartitioning(order_id, _lane,")


def test_other_category_groups_are_filtered_before_product_join(spark):
    products_df = spark.range(2000).selectExpr(
        "id AS product_id",
        "if(id < 100, 'Sweet', 'Salty') AS category_group",
        "'mix' AS category_name",
    )
    fact_df = products_df.selectExpr(
        "product_id",
        "'A-001' AS order_id",
        "1D AS quantity",
        "2D AS revenue_usd",
        "true AS is_valid_sale",
    )
    with mock.patch.object(standard, "lookup", wraps=standard.lookup) as lookup_spy:
        assert bag(standard.category_revenue(fact_df, products_df)) == {
            ("Sweet", "mix", 1, 100.0, 200.0): 1
        }
    assert lookup_spy.call_args.args[0].count() < 200


def test_number_rows_scales_sort_partitions_with_row_count(spark, monkeypatch):
    monkeypatch.setattr("orderloom.operators.layout._MOST_ROWS", 500)
    numbered_df = number_rows(spark.range(20_000), ["id"], "n")
    partition_counts_df = numbered_df.groupBy(spark_partition_id()).agg(
        count_if(col("n") == col("id") + 1)
    )
    partition_sizes = [size for _, size in partition_counts_df.collect()]
    assert sum(partition_sizes) == 20_000
    assert max(partition_sizes) < 2000


def test_merge_joins_only_deletion_candidates(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    ids_df = spark.range(2000).withColumn("day", lit(date(2024, 1, 1)))
    with store.transaction() as txn, mock.patch(
        "orderloom.sources.store.lookup", wraps=joins.lookup
    ) as lookup_spy:
        txn.create("ids", ids_df, "day")
        txn.merge(
            "ids",
            ["id"],
            remove=ids_df.where("id < 20"),
            insert=ids_df.where("id < 10"),
        )
    assert lookup_spy.call_args.args[0].count() < 100
    assert bag(store.read("ids")) == bag(ids_df.where("id < 10 OR id >= 20"))


def test_order_fingerprinting_shuffles_lines_once(spark, small_dir, written):
    discover_queries()["match_resubmitted_orders"](spark, small_dir)
    assert written("lines") == written("orders") == []
    assert get_shuffle_partitionings(*written("fingerprints"), "all_lines") == []


def test_resubmission_matching_handles_skewed_order(spark, tmp_path):
    original = [
        ("A-1", 1, "1/1/2024 9:00", product_id, 1.0, "paid")
        for product_id in range(300)
    ]
    resubmitted = [
        ("A-2", 1, "1/1/2024 9:05", product_id, 1.0, "paid")
        for product_id in range(299)
    ]
    matches_df = discover_queries()["match_resubmitted_orders"](
        spark, write_tables(tmp_path, raw_orders=original * 5 + resubmitted)
    )
    actual_df = matches_df.select(
        "order_id",
        "line_count",
        "original_order_id",
        "original_line_count",
        "match_kind",
    )
    assert bag(actual_df) == {("A-002", 299, "A-001", 300, "one_line_differs"): 1}


def test_sparse_id_bitmap_is_not_broadcast(spark, monkeypatch, nothing_looks_small):
    monkeypatch.setattr("orderloom.operators.joins._MOST_BROADCAST_ROWS", 100)
    for step, is_shuffled in ((1, False), (64, True)):
        flagged_df = joins.flag_key_exists(
            spark.range(10), spark.range(0, 1000 * step, step), "id", "known"
        )
        assert bool(get_shuffle_partitionings(flagged_df, "_fact__word")) == is_shuffled


@pytest.fixture
def five_partitions_dir(tmp_path, monkeypatch):
    """Write orders for 2,500 customers and limit partitions to 500 rows."""
    monkeypatch.setattr("orderloom.operators.layout._MOST_ROWS", 500)
    orders = [(f"A-{i}", i, "1/1/2024 9:00", i, 1.0, "paid") for i in range(2500)]
    return write_tables(tmp_path, raw_orders=orders)


def test_active_days_are_shuffled_once_into_bounded_partitions(
    spark, five_partitions_dir, nothing_looks_small
):
    report_df = discover_queries()["daily_active_users"](spark, five_partitions_dir)
    (partitioning,) = get_shuffle_partitionings(report_df, "customer_id", "date_key")
    assert partitioning.startswith("hashpartitioning(customer_id, 5)")


def test_rolling_windows_reuse_active_day_partitioning(
    spark, five_partitions_dir, nothing_looks_small
):
    report_df = discover_queries()["rolling_active_users"](spark, five_partitions_dir)
    (partitioning,) = get_shuffle_partitionings(report_df, "customer_id", "date_key")
    assert partitioning.startswith("hashpartitioning(customer_id, 5)")
