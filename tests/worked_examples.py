"""Small synthetic datasets with hand-calculated expected query results.

Expected results are text tables keyed by query name, optionally followed by a WHERE clause.
"""

from datetime import datetime

USD_RATES = [(0, "2020-01-01", "USD", 1.0)]
SWEET_CATEGORIES = [(1, "Sweet", "all")]


def snapshot(cust_id, snapshot_date, region=None, active=None, cust_type=None):
    return cust_id, snapshot_date, None, region, cust_type, None, active


def january(day, hour=0, minute=0):
    return datetime(2025, 1, day, hour, minute)


# Two customers tie on revenue across a year boundary. One changes region, the other has none. A third has no orders.
NEW_YEAR = {
    "raw_customers": [
        snapshot(1, "1/1/2023", "north", "y", "kiosk"),
        snapshot(1, "1/2/2024", "south"),
        snapshot(2, "1/1/2024", None, "n"),
        snapshot(3, "1/1/2020", "south", "y", "kiosk"),
    ],
    "raw_categories": [*SWEET_CATEGORIES, (2, "Candy", "Sweet")],
    "raw_products": [
        (10, 2, "drops", 10.0, "USD"),
        (11, None, "loose", 5.0, "USD"),
        (12, 1, "sample", None, "USD"),
    ],
    "raw_rates": [(0, "2023-01-02", "USD", 1.0), (1, "2023-12-01", "USD", 2.0)],
    "raw_orders": [
        ("A-1", 2, "12/30/2023 9:00", 11, 1.0, "shipped"),
        ("A-1", 1, "12/30/2023 9:00", 10, 2.0, "paid"),
        ("A-2", 1, "1/2/2024 9:00", 10, 1.0, "paid"),
        ("A-2", 1, "1/2/2024 9:00", 12, 1.0, "paid"),
        (None, 2, "1/6/2024 9:00", 11, 5.0, "paid"),
        ("A-3", None, "1/6/2024 9:00", 10, 1.0, "paid"),
        ("A-4", 1, "1/6/2024 9:00", 10, 1.0, None),
        ("A-5", 1, "1/6/2024 9:00", 10, 3.0, "cancelled"),
    ],
}
NEW_YEAR_RESULTS = {
    "order_totals": """
        A-001 1 2023-12-30T09:00 2 0 2 3 50
        A-002 1 2024-01-02T09:00 2 0 2 2 20
        A-003 - 2024-01-06T09:00 1 1 0 0 0
        A-004 1 2024-01-06T09:00 1 0 0 0 0
        A-005 1 2024-01-06T09:00 1 0 0 0 0""",
    "revenue_cube": """
        0 2023 south Sweet 1 1 2 40
        0 2023 -     -     1 1 1 10
        0 2024 south Sweet 1 1 2 20
        0 2024 -     -     0 1 5 50
        1 2023 south -     1 1 2 40
        1 2023 -     -     1 1 1 10
        1 2024 south -     1 1 2 20
        1 2024 -     -     0 1 5 50
        2 2023 -     Sweet 1 1 2 40
        2 2023 -     -     1 1 1 10
        2 2024 -     Sweet 1 1 2 20
        2 2024 -     -     0 1 5 50
        3 2023 -     -     1 2 3 50
        3 2024 -     -     1 2 7 70
        4 -    south Sweet 2 1 4 60
        4 -    -     -     1 1 6 60
        5 -    south -     2 1 4 60
        5 -    -     -     1 1 6 60
        6 -    -     Sweet 2 1 4 60
        6 -    -     -     1 1 6 60
        7 -    -     -     2 2 10 120""",
    "daily_revenue_trend": """
        south 2023-12-30 40 40      40
        south 2023-12-31 0  20      40
        south 2024-01-01 0  13.3333 0
        south 2024-01-02 20 15      20
        south 2024-01-03 0  12      20
        south 2024-01-04 0  10      20
        south 2024-01-05 0  8.5714  20
        south 2024-01-06 0  2.8571  20
        -     2023-12-30 10 10      10
        -     2023-12-31 0  5       10
        -     2024-01-01 0  3.3333  0
        -     2024-01-02 0  2.5     0
        -     2024-01-03 0  2       0
        -     2024-01-04 0  1.6667  0
        -     2024-01-05 0  1.4286  0
        -     2024-01-06 50 7.1429  50""",
    "category_growth": """
        Sweet 2023-12-01 40 -   -
        Sweet 2024-01-01 20 0.5 -
        -     2023-12-01 10 -   -
        -     2024-01-01 50 5   -""",
    "status_pivot": """
        2023-12-01 kiosk 1 0 40 0  0  0
        2023-12-01 -     1 0 0  10 0  0
        2024-01-01 kiosk 4 0 20 0  60 20
        2024-01-01 -     1 0 50 0  0  0""",
    "constant_currency_revenue": """
        2023-12-01 USD 50 0 0  0
        2024-01-01 USD 70 2 70 35""",
    "revenue_by_region_at_order": """
        2023 north south 1 40
        2023 -     -     1 10
        2024 south south 2 20
        2024 -     -     1 50""",
    "customer_rfm": """
        1 4 2 60 1 3 1
        2 0 1 60 3 1 1""",
    "lifetime_value_distribution": """
        active   kiosk 2 1 60 30 30 54
        inactive -     1 1 60 60 60 60""",
    "lifetime_value_by_status": """
        1 active   3 2 60
        2 unknown  1 1 10
        2 inactive 1 0 50""",
    "category_tree_revenue": """
        Candy 2 1 3 60
        Sweet 3 2 4 60""",
}

# $100 of revenue over thirteen months with gaps. One month has an order but zero revenue.
SPARSE_YEAR = {
    "raw_customers": [
        snapshot(1, "1/10/2023", "north", "y"),
        snapshot(1, "4/1/2023", None, "n"),
        snapshot(1, "4/30/2023", None, "y"),
        snapshot(2, "1/31/2023", "north", "y"),
        snapshot(2, "5/1/2023", None, "n"),
    ],
    "raw_categories": SWEET_CATEGORIES,
    "raw_products": [
        (prod_id, 1, "snack", float(prod_id != 14), "USD") for prod_id in range(10, 16)
    ],
    "raw_rates": USD_RATES,
    "raw_orders": [
        ("B-1", 1, "1/1/2023 9:00", 10, 80.0, "paid"),
        ("B-2", 2, "1/31/2023 9:00", 14, 1.0, "paid"),
        ("B-3", 2, "3/1/2023 9:00", 11, 15.0, "paid"),
        ("B-4", 1, "12/31/2023 9:00", 14, 1.0, "paid"),
        ("B-5", 1, "1/31/2024 9:00", 13, 2.0, "paid"),
        ("B-5", 1, "1/31/2024 9:00", 12, 2.0, "paid"),
        ("B-6", 1, "1/31/2024 9:00", 15, 1.0, "paid"),
    ],
}
SPARSE_YEAR_RESULTS = {
    "product_abc_classes": """
        10 80 1 0.8  A
        11 15 2 0.95 B
        12 2  3 0.97 C
        13 2  4 0.99 C
        15 1  5 1    C""",
    "category_growth": """
        Sweet 2023-01-01 80 - -
        Sweet 2023-03-01 15 - -
        Sweet 2023-12-01 0  - -
        Sweet 2024-01-01 5  - 0.0625""",
    "cohort_retention": """
        2023-01-01 0  2 2 1
        2023-01-01 2  1 2 0.5
        2023-01-01 11 1 2 0.5
        2023-01-01 12 1 2 0.5""",
    "rolling_active_users WHERE year(date_key) = 2023 AND dayofyear(date_key) IN (1, 7, 8, 30, 31, 60, 90)": """
        north 2023-01-01 1 1 1
        north 2023-01-07 0 1 1
        north 2023-01-08 0 0 1
        north 2023-01-30 0 0 1
        north 2023-01-31 1 1 1
        north 2023-03-01 1 1 1
        north 2023-03-31 0 0 0""",
    "customer_status_changes": """
        2023-01-01 2 0 0 2
        2023-02-01 0 0 0 2
        2023-03-01 0 0 0 2
        2023-04-01 0 1 1 2
        2023-05-01 0 1 0 1""",
}

# Outlier cases by product: just above the threshold, below the minimum sample size, and exactly at the threshold.
_QUANTITIES = {
    10: [1] * 10 + [2] * 8 + [51, 52],
    11: [1] * 18 + [1000],
    12: [1] * 19 + [51],
}
BULK_ORDERS = {
    "raw_customers": [snapshot(1, "1/1/2024")],
    "raw_products": [(prod_id, 1, "snack", 1.0, "USD") for prod_id in _QUANTITIES],
    "raw_orders": [
        (f"B-{i}", 1, "1/2/2024 9:00", prod_id, float(quantity), None)
        for prod_id, quantities in _QUANTITIES.items()
        for i, quantity in enumerate(quantities)
    ],
}
BULK_ORDER_RESULTS = {
    "quantity_outliers": "B-19 1 10 2024-01-02T09:00 2024-01-02 - 52 1.5 0.5"
}

# Change events for one order line: tied timestamps, a repeated status, a redelivery and a null timestamp.
ONE_LINE = {
    "order_deliveries": [
        (1, january(2), january(1), "A-1", 1, "1/1/2025 0:00", 10, 1.0, "paid"),
        (
            2,
            january(2, 0, 1),
            january(1),
            "A-001",
            1,
            "1/1/2025 0:00",
            10,
            1.0,
            " Created",
        ),
        (3, january(2, 5), january(1, 1), "A-1", 1, "12/1/2024 0:00", 10, 1.0, "paid"),
        (4, january(3), january(2, 2), "A-1", 1, "soon", 10, 1.0, "shipped"),
        (5, january(3), None, "A-1", 1, None, 10, 1.0, "cancelled"),
        (6, january(3, 3), january(2, 2), "A-1", 1, "soon", 10, 1.0, "shipped"),
    ]
}
ONE_LINE_RESULTS = {
    "order_status_transitions": """
        created paid    1 0     0
        paid    shipped 1 90000 90000""",
    "delivery_lateness": """
        2025-01-02 3 2 0 2 2024-12-01
        2025-01-03 3 1 3 0 -""",
}

# A two-line order that becomes overdue on January 3, plus change events that never add a line to the backlog.
OPEN_ORDERS = {
    "raw_customers": [snapshot(1, "1/1/2024")],
    "raw_categories": SWEET_CATEGORIES,
    "raw_products": [(10, 1, "drops", 2.0, "USD"), (11, 1, "sample", None, "USD")],
    "raw_rates": USD_RATES,
    "order_deliveries": [
        (1, january(20), january(1), "A-1", 1, "12/26/2024 9:00", 10, 3.0, "created"),
        (2, january(1), january(1), "A-1", 1, "12/26/2024 9:00", 11, 1.0, "created"),
        (4, january(2), january(2), "A-1", 1, "12/26/2024 9:00", 10, 4.0, "paid"),
        (3, january(2), january(2), "A-1", 1, "12/26/2024 9:00", 10, 9.0, "created"),
        (5, january(4), january(4), "A-1", 1, "12/26/2024 9:00", 10, 4.0, "shipped"),
        (6, january(4), january(4, 1), "A-2", 1, "1/4/2025 1:00", 10, 1.0, "paid"),
        (7, january(4), january(4, 2), "A-2", 1, "1/4/2025 1:00", 10, 1.0, "cancelled"),
        (8, january(5), january(5), "A-3", 9, "1/5/2025 0:00", 10, 1.0, "paid"),
        (9, january(6), None, "A-1", 1, "12/26/2024 9:00", 11, 1.0, "shipped"),
        (10, january(7), january(7), None, 1, "1/7/2025 0:00", 10, 1.0, "paid"),
    ],
}
OPEN_ORDER_RESULTS = {"open_order_backlog": """
        2025-01-01 created 2 1 6 0
        2025-01-02 created 1 1 0 0
        2025-01-02 paid    1 1 8 0
        2025-01-03 created 1 1 0 1
        2025-01-03 paid    1 1 8 1
        2025-01-04 created 1 1 0 1
        2025-01-05 created 1 1 0 1"""}

# One example of each data quality issue the audits check for.
DIRTY_DATA = {
    "raw_customers": [
        (1, "1/1/2024", "xa", "North", None, "01", "y"),
        snapshot(1, "1/5/2024", " north "),
        snapshot(1, "1/10/2024", "west"),
        snapshot(1, "1/10/2024", "east", "n"),
        snapshot(1, "1/20/2024", "north", "Y"),
        snapshot(2, None, "south"),
        snapshot(None, "1/1/2024", "south"),
    ],
    "raw_categories": [
        (1, "Sweet", "ALL"),
        (2, "Candy", "Sweet"),
        (2, "Candy", "Gift"),
        (3, "Hen", "Egg"),
        (4, "Egg", "Hen"),
        (5, None, "Sweet"),
    ],
    "raw_products": [
        (10, 1, "a", 2.0, "USD"),
        (10, 1, "a", None, "usd"),
        (11, 2, "b", 3.0, "USD"),
        (12, 1, "c", 4.0, "YEN"),
        (None, 1, "d", 1.0, "USD"),
    ],
    "raw_rates": [
        (1, "2024-01-01", " usd", 3.0),
        (0, "2024-01-01", "USD", 1.0),
        (2, "2024-01-01", "USD", None),
        (3, "2024-01-03", "USD", 1.5),
        (4, "2024-01-03", "USD", 1.5),
        (5, "2024-01-02", "YEN", None),
        (6, "2024-01-02", "YEN", 0.5),
        (7, "soon", "USD", 9.0),
        (8, "2024-01-04", "USD", 1.515),
    ],
    "rate_files": [
        (
            2,
            "a",
            january(1),
            '[{"date": "2024-01-05", "currency": "usd"}, {"date": "x", "conversion": 6}]',
        ),
        (
            1,
            "b",
            january(2),
            '[{"date": "2024-01-05", "currency": "USD", "conversion": 8}]',
        ),
        (
            3,
            "c",
            january(2),
            '[{"date": "2024-01-02", "currency": "YEN", "conversion": 7}]',
        ),
        (
            4,
            "d",
            january(2),
            '[{"date": "2024-01-05", "conversion": 4}, {"date": "2024-01-05", "conversion": 3}]',
        ),
    ],
    "raw_orders": [
        *[("A-1", 1, "12/31/2023 9:00", 12, 1.0, "paid")] * 2,
        ("A-001", 1, "12/31/2023 09:00", 12, 1.0, "Paid"),
        *[("A-2", 1, "1/3/2024 9:00", 10, 1.0, "paid")] * 2,
        ("A-2", None, "1/3/2024 9:00", 10, 0.5, None),
        ("A-3", 1, "1/20/2024 0:00", 11, 1.0, "cancelled"),
        ("A-4", 9, "1/21/2024 9:00", None, None, "shipped"),
        (None, 9, "1/22/2024 9:00", 11, 2.0, "paid"),
        ("A-5", 2, "1/22/2024 9:00", 12, 1.0, "created"),
        ("A-6", 1, "never", 10, 1.0, "paid"),
    ],
}

# Late-arriving snapshots backdate a customer's first version and turn the redundant March snapshot into a new
# version. They also add a missing customer whose order previously failed validation.
LATE_SNAPSHOTS = {
    "raw_customers": [
        snapshot(1, "1/10/2024", "north", "y"),
        snapshot(1, "3/1/2024", "north", "y"),
        snapshot(2, "1/1/2024", "east", "y"),
        snapshot(4, "1/1/2024", "east", "y"),
    ],
    "customer_deliveries": [
        (1, datetime(2025, 2, 9), *snapshot(1, "1/5/2024", "north", "y")),
        (2, january(9), *snapshot(1, "2/1/2024", None, "n")),
        (3, january(9), *snapshot(3, "1/1/2024", "west")),
        (4, january(9), *snapshot(4, "1/1/2024", "west")),
        (5, datetime(2025, 2, 9), *snapshot(4, "1/1/2024", "south")),
        (6, january(9), *snapshot(2, "soon", "west")),
    ],
    "raw_categories": SWEET_CATEGORIES,
    "raw_products": [(10, 1, "drops", 2.0, "USD"), (11, 1, "sample", None, "USD")],
    "raw_rates": USD_RATES,
    "raw_orders": [
        ("A-1", 1, "1/5/2024 9:00", 10, 1.0, "paid"),
        ("A-2", 1, "1/31/2024 9:00", 10, 1.0, "paid"),
        ("A-3", 1, "2/1/2024 9:00", 10, 3.0, "paid"),
        ("A-4", 1, "2/29/2024 9:00", 11, 1.0, "paid"),
        ("A-5", 1, "3/1/2024 9:00", 10, 1.0, "paid"),
        ("A-6", 2, "2/1/2024 9:00", 10, 1.0, "paid"),
        ("A-7", 3, "2/1/2024 9:00", 10, 1.0, "paid"),
    ],
}
LATE_SNAPSHOT_RESULTS = {
    "merge_late_customer_snapshots": """
        1 1 2024-01-05 2024-02-01 False - north - - True  inserted
        1 2 2024-02-01 2024-03-01 False - north - - False inserted
        1 3 2024-03-01 -          True  - north - - True  inserted
        2 1 2024-01-01 -          True  - east  - - True  kept
        3 1 2024-01-01 -          True  - west  - - False inserted
        4 1 2024-01-01 -          True  - west  - - True  changed""",
    "backfill_status_at_order": """
        1 unknown active   1 2024-01-05 2024-01-05 2
        1 active  inactive 2 2024-02-01 2024-02-29 6""",
}

# An order file, an invalid correction that changes a line's order date, and a redelivery of the first file.
# An exchange rate file arrives last.
_HEADER = "order_id,cust_id,order date,prod_id,quantity,status"
_FIRST_FILE = f"""{_HEADER}
A-1,1,1/2/2025 9:00,10,1,paid
A-2,1,1/2/2025 9:00,10,1,created
A-002,1,1/2/2025 9:00,10,5,paid
A-3,1,soon,10,1,paid
A-4,1"""
LANDED_FILES = {
    "raw_customers": [snapshot(1, "1/1/2024")],
    "raw_categories": SWEET_CATEGORIES,
    "raw_products": [(10, 1, "drops", 2.0, "USD")],
    "raw_rates": USD_RATES,
    "order_files": [
        (9, "a.csv", january(3), _FIRST_FILE),
        (2, "a.csv", january(4), f"{_HEADER}\nA-1,,1/1/2025 9:00,10,2,paid"),
        (3, "b.csv", january(5), _FIRST_FILE),
    ],
    "rate_files": [
        (
            1,
            "r.json",
            january(6),
            '[{"date": "2025-01-02", "currency": "USD", "conversion": 1.5}]',
        )
    ],
}
LANDED_LINES = """
    A-001 - 10 2025-01-01T09:00 2025-01-01 paid 2 USD 2 1   2 4  True  missing cust_id False 2 2
    A-002 1 10 2025-01-02T09:00 2025-01-02 paid 5 USD 2 1.5 3 15 False -               True  9 4"""
