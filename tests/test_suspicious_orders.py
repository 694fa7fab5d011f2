"""Tests that unusual and resubmitted order detection flags the injected cases with no false positives."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest

from orderloom.learning import queries as learning
from orderloom.learning.unusual_orders import detect_unusual_orders
from orderloom.quality import queries as quality
from orderloom.quality.resubmissions import MATCH_KINDS, match_resubmitted_orders
from tests.support import bag, make_df, rows

START = datetime(2024, 1, 1, 9)
FACT_SCHEMA = """order_id string, customer_id bigint, order_ts timestamp_ntz, date_key date, quantity double,
          revenue_usd double, is_faulty boolean"""
ORDER_LINE_SCHEMA = "order_id string, cust_id bigint, order_ts timestamp_ntz, prod_id bigint, quantity double"


def order(order_id, customer_id, day_offset, quantities, price=3.0, faulty=False):
    order_ts = START + timedelta(days=day_offset)
    return [
        (
            order_id,
            customer_id,
            order_ts,
            order_ts.date(),
            qty,
            price and qty * price,
            faulty,
        )
        for qty in quantities
    ]


def test_detects_outliers_against_per_customer_baseline(spark):
    rng, wholesaler_id = random.Random(1), 0
    lines = []
    for customer_id in range(40):
        scale = 100 if customer_id == wholesaler_id else 1
        for day in range(30):
            quantities = [
                float(scale * rng.randint(1, 4)) for _ in range(rng.randint(1, 3))
            ]
            lines += order(f"usual-{customer_id}-{day}", customer_id, day, quantities)
    lines += order("slipped-finger", 1, 40, [400.0], price=None) + order(
        "bulk-as-ever", wholesaler_id, 40, [400.0]
    )
    lines += order("wrong-price", 2, 40, [1.0], price=9000.0) + order(
        "whole-shop", 3, 40, [1.0] * 90, price=0.1
    )
    lines += order("already-faulty", 4, 40, [400.5], faulty=True) + order(
        None, 4, 40, [400.0]
    )
    lines += order("newcomer", 99, 40, [5.0])
    for i in range(25):
        lines += order(f"burst-{i}", 5, 40, [2.0])

    flagged = {
        row.order_id: row
        for row in detect_unusual_orders(make_df(spark, FACT_SCHEMA, lines)).collect()
    }
    assert {order_id: row.measure for order_id, row in flagged.items()} == {
        "slipped-finger": "largest_quantity",
        "wrong-price": "value_usd",
        "whole-shop": "line_count",
        **{f"burst-{i}": "orders_that_day" for i in range(25)},
    }
    assert flagged["slipped-finger"].observed == 400
    assert 2 < flagged["slipped-finger"].usual < 4


def match_kind(left_items, right_items):
    shared_count = len(left_items.items() & right_items.items())
    if left_items == right_items:
        return "same_lines"
    if left_items.keys() == right_items.keys() and len(left_items) >= 2:
        return "same_products"
    if shared_count >= 2 and max(len(left_items), len(right_items)) - shared_count <= 1:
        return "one_line_differs"
    return None


def test_resubmissions_match_brute_force_pairwise_comparison(spark):
    rng = random.Random(2)
    orders = [
        (
            START + timedelta(minutes=10 * rng.randrange(100)),
            f"A-{i}",
            rng.choice([1, 1, 1, 2]),
            {
                prod_id: rng.choice([1.0, 1.0, 2.0, None])
                for prod_id in rng.sample(range(5), rng.randint(1, 4))
            },
        )
        for i in range(300)
    ]
    expected = Counter()
    for ts, order_id, cust_id, basket in orders:
        matches = [
            (-MATCH_KINDS.index(kind), prior_ts, prior_order_id, kind)
            for prior_ts, prior_order_id, prior_cust_id, prior_basket in orders
            if prior_cust_id == cust_id and (prior_ts, prior_order_id) < (ts, order_id)
            if ts - prior_ts <= timedelta(hours=1)
            and (kind := match_kind(basket, prior_basket))
        ]
        if matches:
            expected[order_id, *max(matches)[2:]] += 1

    lines = [
        (order_id, cust_id, ts, *line)
        for ts, order_id, cust_id, basket in orders
        for line in basket.items()
    ]
    dirty_lines = [
        *lines[:50],
        (None, 1, START, 1, 1.0),
        ("B-1", None, START, 1, 1.0),
        ("B-2", None, START, 1, 1.0),
    ]
    matches_df = match_resubmitted_orders(
        make_df(spark, ORDER_LINE_SCHEMA, lines + dirty_lines)
    )
    assert bag(matches_df, "order_id", "original_order_id", "match_kind") == expected
    assert {kind for *_, kind in expected} == set(MATCH_KINDS)


def test_distinguishes_routine_orders_from_resubmissions(spark):
    routine_lines = [
        (f"routine-{i}", 1, START + timedelta(minutes=45 * i), 7, 1.0)
        for i in range(5000)
    ]
    resubmitted_lines = [
        ("first", 1, START, 8, 3.0),
        ("again", 1, START + timedelta(minutes=2), 8, 3.0),
    ]
    matches_df = match_resubmitted_orders(
        make_df(spark, ORDER_LINE_SCHEMA, routine_lines + resubmitted_lines)
    )
    non_routine_df = matches_df.where("NOT is_routine")
    assert rows(non_routine_df, "order_id", "original_order_id", "match_kind") == [
        ("again", "first", "same_lines")
    ]
    assert matches_df.where("is_routine").count() == 4999


@pytest.mark.parametrize("within_minutes", [60, 120])
def test_detects_retry_burst_in_single_day_feed(spark, within_minutes):
    timestamps = [START + timedelta(minutes=57 + 3 * attempt) for attempt in range(4)]
    lines = [
        (f"try-{attempt}", 1, ts, prod_id, 1.0)
        for attempt, ts in enumerate(timestamps)
        for prod_id in range(3)
    ]
    matches_df = match_resubmitted_orders(
        make_df(spark, ORDER_LINE_SCHEMA, lines), within_minutes
    )
    assert sorted(rows(matches_df, "order_id", "is_routine")) == [
        ("try-1", False),
        ("try-2", False),
        ("try-3", False),
    ]


@pytest.mark.parametrize(
    "query", [learning.detect_unusual_orders, quality.match_resubmitted_orders]
)
def test_handles_edge_case_and_empty_tables(spark, awkward_dir, empty_dir, query):
    result_rows = rows(query(spark, awkward_dir))
    assert len({row[:2] for row in result_rows}) == len(result_rows)
    assert not any(value is None for row in result_rows for value in row)
    assert rows(query(spark, empty_dir)) == []
