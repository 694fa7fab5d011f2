"""Tests for the side outputs that queries write in addition to their returned result."""

import pytest
from pyspark.sql.functions import dayofmonth
from orderloom.quality import queries as quality
from orderloom.sources.store import TableStore
from orderloom.sources.warehouse import Warehouse
from orderloom.streaming import queries as streaming
from orderloom.streaming.live_metrics import REJECT_ALERTS
from tests.support import bag, rows, write_tables


def test_reject_rate_of_exactly_ten_percent_does_not_alert(spark, tmp_path):
    line_counts = {"1/1/2024 9:00": 10, "1/2/2024 9:00": 9}
    data_dir = write_tables(
        tmp_path / "data",
        raw_orders=[
            ("A-1", 1, ts, 10, float(qty), "paid")
            for ts in line_counts
            for qty in range(line_counts[ts])
        ],
        raw_customers=[(1, *[None] * 6)],
        raw_products=[(10, *[None] * 4)],
    )
    assert quality.reject_rate_alerts(spark, data_dir, tmp_path).count() == 2
    alerts_df = Warehouse(spark, tmp_path).read("quality", "reject_rate_alerts")
    assert rows(alerts_df, dayofmonth("order_date"), "top_reason") == [
        (2, "non-integer or zero quantity")
    ]


def test_stream_alerts_table_matches_alerting_windows(spark, awkward_dir, tmp_path):
    windows_df = streaming.stream_reject_rate(
        spark, awkward_dir, tmp_path, alert_share=0.3
    )
    assert set(rows(windows_df, "alert")) == {(True,), (False,)}
    assert bag(TableStore(spark, tmp_path).read(REJECT_ALERTS)) == bag(
        windows_df.where("alert")
    )
