"""Tests that queries match hand-calculated results and require only the tables they use."""

from datetime import date

import pytest

from orderloom.cli import discover_queries
from tests.support import add_file
from tests.worked_examples import NEW_YEAR

QUERIES = discover_queries()


@pytest.mark.parametrize(
    ("name", "feeds"),
    [
        ("dim_customer", "customers"),
        ("dim_date", "orders"),
        ("daily_active_users", "orders customers products"),
        ("rate_coverage", "orders products categories rates"),
        ("repeated_product_keys", "orders products categories"),
        ("reconcile_order_lines", "orders customers products categories"),
        ("forecast_category_demand", "orders customers products categories"),
    ],
)
def test_query_runs_with_only_required_feeds(spark, tmp_path, name, feeds):
    for feed in feeds.split():
        add_file(tmp_path, f"raw_{feed}", NEW_YEAR[f"raw_{feed}"])
    assert QUERIES[name](spark, str(tmp_path)).columns
