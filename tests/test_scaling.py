"""Tests that query plans scale to large, skewed tables."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    date_from_unix_date,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from orderloom.cleaning.layer import store_clean_layer
from orderloom.cleaning.orders import normalize_order_lines
from orderloom.cli import discover_queries
from orderloom.estimates import sketches
from orderloom.metrics import queries as metrics
from orderloom.model.views import ModelViews
from orderloom.operators.joins import asof_join, lookup, flag_key_exists
from orderloom.operators.layout import SALT_COLUMN, KeyLayout
from orderloom.operators.ordering import number_rows
from orderloom.reports import queries as reports
from orderloom.sources.tables import read_raw_tables, read_table
from orderloom.sources.warehouse import Warehouse
from tests.support import bag, get_final_plan, make_df, rows, write_tables


@pytest.fixture
def nothing_is_small(settings, many_partitions):
    """Configure Spark to plan queries as if the test tables were very large."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which one hot key accounts for a third of the rows."""
    key = when(col("id") % 3 == 0, 7).otherwise(col("id") % 5000)
    return spark.range(0, 150_000, numPartitions=8).select(
        key.alias("key"), xxhash64("id").alias("value")
    )


def test_each_lookup_uses_skew_join_despite_aggregations_on_join_key(
    spark, skewed, nothing_is_small
):
    grouped = spark.range(10_000).groupBy((col("id") % 5000).alias("key"))
    df = lookup(
        lookup(skewed, grouped.agg(F.min("id").alias("a")), "key"),
        grouped.agg(F.max("id").alias("b")),
        "key",
    )
    assert (
        get_final_plan(df.groupBy("key").max("value", "a", "b")).count("skew=true") == 2
    )


def test_number_rows_spreads_hot_leading_key_across_partitions(
    skewed, nothing_is_small
):
    numbered_df = number_rows(skewed, ["key", "value"], "n")
    assert rows(numbered_df.agg(F.min("n"), F.max("n"), count_distinct("n"))) == [
        (1, 150_000, 150_000)
    ]
    partition_counts_df = numbered_df.groupBy(spark_partition_id()).agg(F.count("n"))
    assert max(count for _, count in rows(partition_counts_df)) < 150_000 / 10


def test_numbered_lines_are_cleaned_and_priced_once_without_materialization(
    spark, small_dir
):
    report_df = metrics.faulty_transactions(spark, small_dir)
    assert all("/raw_" in path for path in report_df.inputFiles())
    plan = get_final_plan(report_df)
    assert plan.count("regexp_replace(order_date") == 1
    assert len(re.findall(r"Join \[currency", plan)) == 1


def test_category_revenue_filters_by_product_before_parsing_orders(spark, small_dir):
    plan = get_final_plan(metrics.category_revenue(spark, small_dir))
    assert plan.index("regexp_replace(order_date") < plan.rindex("LeftSemi")


def test_sketches_avoid_customer_shuffle_and_count_in_one_scan(spark, small_dir):
    model = ModelViews.open(spark, small_dir)
    plan = get_final_plan(
        sketches.build_daily_customer_sketches(model.flagged_rows, model.dim_customer)
    )
    assert (
        len(
            re.findall(r"Exchange hashpartitioning\([^)]*(?:date_key|order_date)", plan)
        )
        == 1
    )
    assert (
        get_final_plan(
            sketches.find_heavy_hitters(model.feeds.orders, ["cust_id", "prod_id"])
        ).count("FileScan")
        == 1
    )


def test_asof_join_does_not_broadcast_replicated_small_table(spark):
    day = date_from_unix_date(pmod(F.hash("id"), 2000))
    history_df = spark.range(150_000).select(col("id").alias("key"), day.alias("since"))
    fact_df = spark.range(3).select(col("id").alias("key"), day.alias("day"))
    assert "Broadcast" in get_final_plan(fact_df.join(history_df, "key", "left"))
    joined_df = asof_join(fact_df, history_df, "key", "day", "since")
    assert "Broadcast" not in get_final_plan(joined_df)
    assert [
        fact_date == effective_date for _, fact_date, effective_date in rows(joined_df)
    ] == [True] * 3


def test_flagged_views_match_with_and_without_broadcast_joins(
    spark, awkward_dir, settings
):
    def collect_views():
        model = ModelViews.open(spark, awkward_dir)
        return bag(model.flagged_rows), bag(model.flagged_by("order_date"))

    with_broadcasts = collect_views()
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert collect_views() == with_broadcasts


def test_lines_are_parsed_once_and_shuffled_once(spark, small_dir):
    plan = get_final_plan(
        normalize_order_lines(read_table(spark, small_dir, "raw_orders"))
    )
    assert plan.count("regexp_replace(order_date") == 1
    assert plan.count("Exchange") == 1


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_dir, settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    plan = get_final_plan(reports.cohort_retention(spark, small_dir))
    assert "GreaterThan(quantity,0.0)" in plan
    assert "ReadSchema: struct<cust_id:bigint>" in plan
    assert "ReadSchema: struct<prod_id:bigint>" in plan
    assert "order_id" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "clean_orders",
        "daily_revenue_trend",
        "rolling_active_users",
        "lifetime_value_by_status",
        "product_pairs",
    ],
)
def test_plans_have_no_python_udfs_or_cross_joins(spark, small_dir, name):
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop",
        get_final_plan(discover_queries()[name](spark, small_dir)),
    )


def test_line_pricing_reuses_deduplication_partitioning(
    spark, small_dir, nothing_is_small
):
    plan = get_final_plan(ModelViews.open(spark, small_dir).priced_lines)
    assert (
        len(re.findall(r"Exchange hashpartitioning\([^)]*(?:prod_id|cust_id)", plan))
        == 1
    )


def test_key_layout_salts_hot_keys_and_aggregates_duplicates(
    spark, skewed, nothing_is_small
):
    duplicates_df = spark.range(50_000).selectExpr(
        "CAST(NULL AS LONG) AS key", "0L AS value"
    )
    layout = KeyLayout.of(skewed.union(duplicates_df), "key")
    assert (set(layout.hot), layout.copied) == ({7, None}, (None,))
    counts_df = layout.counted(skewed.union(duplicates_df))
    assert rows(counts_df.agg(F.count("*"), F.max("count"), F.max(SALT_COLUMN))) == [
        (150_001, 50_000, layout.partitions - 1)
    ]
    lookup_df = make_df(
        spark, "key bigint, label string", [(7, "a"), (7, "b"), (8, "c"), (None, "d")]
    )
    label_counts_df = layout.lookup(counts_df, lookup_df).groupBy("label").count()
    assert dict(rows(label_counts_df)) == {
        "a": 50_020,
        "b": 50_020,
        "c": 20,
        None: 99_961,
    }


def test_flag_key_exists_is_exact_at_bitmap_word_boundaries(spark):
    ids = [-(2**63), -65, -64, -1, 0, 1, 31, 32, 63, 64, 2**63 - 1]
    fact_df = make_df(spark, "id bigint", [(key,) for key in [*ids, None]])
    for known_ids in (ids[::2], ids[1::2]):
        lookup_df = make_df(
            spark, "id bigint", [(key,) for key in [*known_ids, *known_ids, None]]
        )
        assert bag(flag_key_exists(fact_df, lookup_df, "id", "known")) == {
            (key, key in known_ids): 1 for key in [*ids, None]
        }


def test_clean_layer_shuffles_lines_once_for_dedup_and_product_join(
    spark, small_dir, tmp_path, nothing_is_small
):
    written_dfs = {}

    class SpyWarehouse(Warehouse):
        def write(self, layer, name, df):
            written_dfs[name] = df
            return super().write(layer, name, df)

    store_clean_layer(
        read_raw_tables(spark, small_dir), SpyWarehouse(spark, str(tmp_path))
    )
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\([^)]*prod_id",
                get_final_plan(written_dfs["clean_orders"]),
            )
        )
        == 1
    )


@pytest.fixture
def layouts_used(monkeypatch):
    """Record the key and partition count of each deduplication, with partitions limited to 500 rows."""
    calls, original_counted = [], KeyLayout.counted

    def spy_counted(layout, df):
        calls.append((layout.key, layout.partitions))
        return original_counted(layout, df)

    monkeypatch.setattr("orderloom.operators.layout._MOST_ROWS", 500)
    monkeypatch.setattr(KeyLayout, "counted", spy_counted)
    return calls


@pytest.mark.parametrize(
    ("name", "key"),
    [
        ("inconsistent_orders", "order_id"),
        ("cohort_retention", "prod_id"),
        ("daily_active_users", "prod_id"),
        ("stream_daily_active_users", "prod_id"),
        ("rolling_active_users", "prod_id"),
    ],
)
def test_deduplication_respects_max_rows_per_partition(
    spark, tmp_path, layouts_used, name, key
):
    orders = [(f"A-{i}", 1, "1/1/2024 9:00", i, 1.0, "paid") for i in range(2500)]
    discover_queries()[name](spark, write_tables(tmp_path, raw_orders=orders)).collect()
    assert layouts_used[-1] == (key, 5)


def test_line_flagging_reuses_deduplication_partitioning(
    spark, small_dir, nothing_is_small
):
    plan = get_final_plan(ModelViews.open(spark, small_dir).flagged_lines)
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\([^)]*(?:prod_id[^)]*_lane|_fact_prod_id|order_id)",
                plan,
            )
        )
        == 1
    )
