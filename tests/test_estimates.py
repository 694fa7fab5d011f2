"""Tests that sketches and samples match exact results within their stated error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, floor, length, lit

from orderloom.cleaning.orders import LINE_COLUMNS
from orderloom.estimates import queries, sampling, sketches
from orderloom.sources.tables import read_raw_tables
from tests.support import bag, run_sql_definition, rows


def test_distinct_count_sketches_are_accurate_bounded_in_size_and_ignore_duplicates(
    spark,
):
    fact_df = spark.range(200_000).select(
        (col("id") % 120_000).alias("customer_id"),
        date_add(lit(date(2024, 1, 30)), floor(col("id") / 50_000).cast("int")).alias(
            "date_key"
        ),
        lit("paid").alias("status"),
        lit(False).alias("is_faulty"),
    )
    customers_df = spark.range(120_000).select(
        col("id").alias("customer_id"), lit("north").alias("region")
    )
    daily_sketches_df = sketches.build_daily_customer_sketches(fact_df, customers_df)
    estimates = rows(sketches.estimate_active_users_by_period(daily_sketches_df))
    exact_counts = {"month": 100_000, "year": 120_000, "all": 120_000}
    assert len(estimates) == 4
    assert all(
        users == pytest.approx(exact_counts[period], rel=0.04)
        for _, period, _, users in estimates
    )
    assert daily_sketches_df.agg(F.max(length("sketch"))).first()[0] < 70_000
    duplicated_sketches_df = sketches.build_daily_customer_sketches(
        fact_df.union(fact_df).repartition(3), customers_df
    )
    assert bag(
        sketches.estimate_active_users_by_period(duplicated_sketches_df)
    ) == Counter(estimates)


def assert_quantiles_within_error(result_df, values_by_month):
    estimates = rows(result_df)
    assert len(estimates) == len(values_by_month)
    for month, order_count, *quantile_values in estimates:
        values = sorted(values_by_month[month])
        assert order_count == len(values)
        for quantile, value in zip((0.5, 0.9, 0.99), quantile_values, strict=True):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            tolerance = len(values) / 1000 + 1
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance
            )


def test_quantiles_stay_within_error_when_month_exceeds_sketch_capacity(spark):
    totals_df = spark.range(200_000).selectExpr(
        "TIMESTAMP_NTZ '2024-01-05' AS order_ts",
        "1 AS valid_lines",
        "double(id * id % 99991) AS revenue_usd",
    )
    values = [i * i % 99991 for i in range(200_000)]
    assert_quantiles_within_error(
        sketches.estimate_order_value_quantiles(totals_df), {date(2024, 1, 1): values}
    )


def test_finds_heavy_hitters_in_long_tailed_data_and_ignores_nulls(spark):
    key_expr = """CASE WHEN id >= 100000 THEN NULL WHEN id % 200 = 0 THEN -1 WHEN id % 400 = 1 THEN -2
                  WHEN id % 4 = 2 THEN -3 ELSE id END"""
    keys_df = spark.range(300_000).selectExpr(f"{key_expr} AS skewed", "id AS even")
    assert sorted(rows(sketches.find_heavy_hitters(keys_df, ["skewed", "even"]))) == [
        ("skewed", -3, 25_000),
        ("skewed", -1, 500),
    ]


def test_each_stratum_is_sampled_at_its_own_rate_in_every_year(spark, medium_dir):
    stratum_by_line = {
        tuple(line[name] for name in LINE_COLUMNS): line["fault_reason"] or "sound"
        for line in run_sql_definition("flag_order_faults", medium_dir).to_pylist()
    }
    sample = queries.sample_lines_for_audit(spark, medium_dir).collect()
    assert len(set(sample)) == len(sample)
    assert all(
        stratum_by_line[row[:7]] == row.stratum
        and row.weight == (100 if row.stratum == "sound" else 5)
        for row in sample
    )
    sample_counts = Counter((row.stratum, row.order_date.year) for row in sample)
    for (stratum, year), size in Counter(
        (stratum, line[4].year) for line, stratum in stratum_by_line.items()
    ).items():
        expected = size * (0.01 if stratum == "sound" else 0.2)
        assert abs(sample_counts[stratum, year] - expected) <= 3 + 5 * math.sqrt(
            expected
        )


def test_sample_is_deterministic_per_seed_regardless_of_partitioning_and_duplicates(
    spark, awkward_dir
):
    feeds = read_raw_tables(spark, awkward_dir)

    def draw_sample(orders_df, seed):
        return bag(
            sampling.draw_audit_sample(
                orders_df, feeds.customers, feeds.products, 0.3, 0.6, seed
            )
        )

    assert (
        draw_sample(feeds.orders, 1)
        == draw_sample(feeds.orders.union(feeds.orders).repartition(5), 1)
        != draw_sample(feeds.orders, 2)
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.approx_active_users,
        queries.approx_order_value_quantiles,
        queries.approx_heavy_keys,
        queries.sample_lines_for_audit,
    ],
)
def test_empty_tables_produce_no_estimates(spark, empty_dir, query):
    assert rows(query(spark, empty_dir)) == []
