"""Tests for the cleaning rules, with one hand-computed case per rule."""

from collections import Counter
from datetime import date

from orderloom.cleaning.catalog import clean_categories
from orderloom.cleaning.customers import clean_customers
from orderloom.cleaning.faults import (
    activity,
    filter_exception_lines,
    flag_faults,
    valid_sales,
)
from orderloom.cleaning.layer import clean_feeds
from orderloom.cleaning.orders import normalize_order_lines, undated_rows
from orderloom.cleaning.rates import clean_rates, filter_undated_quotes
from tests.support import bag, make_raw_df, make_raw_feeds, rows

NOON = "3/7/2023 12:00"
CUSTOMERS = [(1, "1/1/2023", "xa", "north", "kiosk", "00501", "y")]
PRODUCTS = [(10, 1, "fudge", 2.0, "Yen")]


def flag_orders(spark, orders, **options):
    products = [*PRODUCTS * 2, (None, 1, "no id", 1.0, "USD")]
    feeds = make_raw_feeds(
        spark, orders=orders, customers=CUSTOMERS * 2, products=products
    )
    return flag_faults(
        normalize_order_lines(feeds.orders), feeds.customers, feeds.products, **options
    )


def test_latest_value_is_selected_per_customer_attribute(spark):
    snapshots = [
        (1, "10/1/2023", " xb ", None, "", None, " Y"),
        (1, "9/1/2023", "xa", "North", "Kiosk", "00501", "n"),
        (None, "1/1/2024", "xc", "south", "kiosk", "1", "y"),
    ]
    assert rows(clean_customers(make_raw_df(spark, "raw_customers", snapshots))) == [
        (1, date(2023, 10, 1), "XB", "north", "kiosk", "00501", True)
    ]


def test_undated_snapshots_rank_as_latest_and_ties_break_on_raw_text(spark):
    snapshots = [
        (1, "unknown", None, "undated", None, None, "yes"),
        (1, "1/1/2024", None, "dated", None, None, "y"),
        (2, "1/1/2024", None, "a", None, None, None),
        (2, "01/01/2024", None, "Z", None, None, None),
    ]
    customers_df = clean_customers(make_raw_df(spark, "raw_customers", snapshots))
    assert sorted(
        rows(customers_df, "cust_id", "created_at", "region", "is_active")
    ) == [
        (1, date(2024, 1, 1), "undated", False),
        (2, date(2024, 1, 1), "a", False),
    ]


def test_category_group_rolls_up_exactly_one_level(spark):
    categories = [
        (1, "Sweet ", "ALL"),
        (2, "toffee", "Sweet"),
        (3, "brittle", " toffee"),
    ]
    categories += [(4, "nuts", "no row"), (5, "stray", None)]
    groups = dict(
        rows(
            clean_categories(make_raw_df(spark, "raw_categories", categories)),
            "cat_id",
            "category_group",
        )
    )
    assert groups == {1: "Sweet", 2: "Sweet", 3: "toffee", 4: "no row", 5: None}


def test_rate_deduplication_keeps_first_in_file_order_even_if_null(spark):
    quotes = [
        (7, "2023-03-07", "YEN", 1.0),
        (3, "2023-03-07", " yen", 2.0),
        (9, "2023-03-07", "Yen", 3.0),
    ]
    quotes += [
        (0, "2023-03-08", "YEN", None),
        (1, "2023-03-08", "YEN", 5.0),
        (2, "pending", "YEN", 6.0),
    ]
    raw_rates_df = make_raw_df(spark, "raw_rates", quotes)
    assert set(rows(clean_rates(raw_rates_df))) == {
        (date(2023, 3, 7), "YEN", 2.0),
        (date(2023, 3, 8), "YEN", None),
    }
    assert rows(filter_undated_quotes(raw_rates_df)) == quotes[-1:]


def test_deduplicates_after_normalization_and_quarantines_undated_rows(spark):
    orders = [
        ("A-7", None, NOON, 10, 1.0, "PAID"),
        (" A-007", None, "03/07/2023 12:00", 10, 1.0, "\tpaid\t"),
        ("A-7", None, NOON, 10, 2.0, "paid"),
        ("A-8", 1, "13/45/2021 0:00", 10, 1.0, "paid"),
    ]
    raw_orders_df = make_raw_df(spark, "raw_orders", orders)
    lines = rows(normalize_order_lines(raw_orders_df), "order_id", "status", "quantity")
    assert sorted(lines) == [("A-007", "paid", 1.0), ("A-007", "paid", 2.0)]
    assert rows(undated_rows(raw_orders_df)) == orders[-1:]


def test_fault_reason_reports_highest_priority_fault(spark):
    cases = {
        (None, 10, 1.0): "missing cust_id",
        (None, 10, 0.0): "non-integer or zero quantity",
        (9, 10, 0.0): "cust_id not in customer table",
        (9, 99, 0.0): "prod_id not in product table",
        (1, None, 1.0): "prod_id not in product table",
        (1, 10, 1.0): None,
    }
    lines_df = flag_orders(
        spark,
        [
            ("A-1", cust_id, NOON, prod_id, quantity, "paid")
            for cust_id, prod_id, quantity in cases
        ],
    )
    assert bag(lines_df, "cust_id", "prod_id", "quantity", "fault_reason") == Counter(
        (*key, cases[key]) for key in cases
    )


def test_only_positive_integer_quantities_are_valid(spark):
    quantities = [None, 0.0, -2.0, 0.1, 2.5, float("nan"), float("inf"), 3.0, 1e30]
    lines_df = flag_orders(
        spark, [("A-1", 1, NOON, 10, quantity, "paid") for quantity in quantities]
    )
    assert sorted(rows(valid_sales(lines_df), "quantity")) == [(3.0,), (1e30,)]
    assert bag(lines_df, "bad_quantity") == {(True,): 7, (False,): 2}


def test_activity_sales_and_exception_filters_select_different_rows(spark):
    statuses = ["paid", "shipped", "created", "canceled", "cancelled", None]
    orders = [(str(status), 1, NOON, 10, 1.0, status) for status in statuses]
    lines_df = flag_orders(spark, [*orders, ("faulty", None, NOON, 10, 1.0, "paid")])
    assert sorted(rows(valid_sales(lines_df), "order_id")) == [("paid",), ("shipped",)]
    assert sorted(rows(activity(lines_df), "order_id")) == [
        ("canceled",),
        ("created",),
        ("paid",),
        ("shipped",),
    ]
    assert sorted(rows(filter_exception_lines(lines_df), "order_id")) == [
        ("cancelled",),
        ("faulty",),
    ]
    assert lines_df.where("is_valid_sale IS NULL").isEmpty()


def test_sale_statuses_are_configurable(spark):
    orders = [("A-1", 1, NOON, 10, 1.0, status) for status in ("paid", "shipped")]
    assert rows(
        valid_sales(flag_orders(spark, orders, sale_statuses=["shipped"])), "status"
    ) == [("shipped",)]


def test_lines_are_priced_at_exchange_rate_as_of_order_date(spark):
    quotes = [
        (0, "2023-03-02", "YEN", 0.5),
        (1, "2023-03-06", "YEN", None),
        (2, "2023-03-08", "YEN", 0.25),
    ]
    revenues = {
        "3/1/2023": None,
        "3/2/2023": 3.0,
        "3/5/2023": 3.0,
        "3/7/2023": None,
        "3/8/2023": 1.5,
        "1/1/2030": 1.5,
    }
    orders = [(day, 1, f"{day} 0:00", 10, 3.0, "paid") for day in revenues]
    cleaned_feeds = clean_feeds(
        make_raw_feeds(
            spark, orders=orders, customers=CUSTOMERS, products=PRODUCTS, rates=quotes
        )
    )
    assert (
        dict(rows(valid_sales(cleaned_feeds.orders), "order_id", "revenue_usd"))
        == revenues
    )


def test_exchange_rate_applies_to_usd_and_unit_price_is_rounded_first(spark):
    feeds = make_raw_feeds(
        spark,
        orders=[("A-1", 1, NOON, 10, 1000.0, "paid")],
        products=[(10, 1, "mint", 0.0625, "usd")],
        rates=[(0, "2023-03-07", "USD", 0.5)],
    )
    assert rows(clean_feeds(feeds).orders, "unit_price_usd", "revenue_usd") == [
        (0.0312, 31.2)
    ]


def test_duplicate_product_and_category_keys_fan_out_priced_lines(spark):
    feeds = make_raw_feeds(
        spark,
        orders=[("A-1", 1, NOON, 10, 1.0, "paid"), ("A-2", 1, NOON, 99, 1.0, "paid")],
        products=[*PRODUCTS, (10, 7, "fudge", 3.0, "Yen")],
        categories=[(1, "cocoa", "Drinks"), (1, "cocoa", "Pantry")],
    )
    priced_lines = bag(clean_feeds(feeds).orders, "order_id", "price")
    assert priced_lines == {("A-001", 2.0): 2, ("A-001", 3.0): 1, ("A-002", None): 1}
