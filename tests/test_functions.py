"""Tests for the text, date and money column expressions."""

from datetime import date, datetime
from decimal import Decimal

import numpy as np
from pyspark.sql.functions import col, expr

from orderloom.functions import dates, money, text
from tests.awkward_data import NO_BREAK_SPACE, WIDE_SPACE
from tests.support import make_df, rows


def assert_maps(spark, column_func, cases, data_type="string"):
    input_df = make_df(spark, f"value {data_type}", [(value,) for value in cases])
    assert dict(rows(input_df, "value", column_func("value"))) == cases


def test_trim_strips_unicode_whitespace_and_preserves_inner_spaces(spark):
    cases = {
        f"\t{WIDE_SPACE}on  hold{NO_BREAK_SPACE}\n": "on  hold",
        "paid": "paid",
        " ": "",
        "": None,
        None: None,
    }
    assert_maps(spark, text.trimmed, {**cases, "~ a ": "~ a", "\N{CANDY}": "\N{CANDY}"})


def test_standard_id_pads_only_prefixed_numbers(spark):
    digits = "9" * 30
    normalized = {
        "A-7": "A-007",
        "A-0007": "A-007",
        "A-0": "A-000",
        "A-01234": "A-1234",
        f"A-0{digits}": f"A-{digits}",
    }
    unchanged = [
        "A-1234",
        "A-100",
        "B-7",
        "a-7",
        "A-",
        "A-7x",
        "A-0x",
        "A--7",
        "A-\N{ARABIC-INDIC DIGIT SEVEN}",
        None,
    ]
    assert_maps(
        spark,
        text.standard_id,
        normalized | {order_id: order_id for order_id in unchanged},
    )
    assert_maps(
        spark,
        lambda value: text.standard_id(value, "WEB/", 5),
        {" WEB/07": "WEB/00007", "A-7 ": "A-7"},
    )


def test_ids_and_decimals_are_parsed_strictly(spark):
    ids = {
        "700123": 700123,
        "700123.0": 700123,
        "-3": -3,
        "9223372036854775807.0": 2**63 - 1,
    }
    assert_maps(
        spark,
        text.parse_id,
        ids | dict.fromkeys(["77.5", "7.00", "12x", " 7", "7\n", str(2**63), "1e3"]),
    )
    decimals = {"2": 2.0, "-0.5": -0.5, ".5": 0.5, "3.": 3.0}
    assert_maps(
        spark,
        text.parse_decimal,
        decimals | dict.fromkeys(["two", "1,5", "NaN", "1d", "."]),
    )


def test_parse_order_time_requires_valid_timestamp_in_feed_format(spark):
    valid = {
        "3/7/2023 9:05": datetime(2023, 3, 7, 9, 5),
        "02/29/2024 23:59": datetime(2024, 2, 29, 23, 59),
        "3/12/2023 2:30": datetime(2023, 3, 12, 2, 30),
    }
    out_of_range = [
        "2/29/2023 9:05",
        "14/3/2024 10:00",
        "3/7/2023 24:00",
        "3/7/2023 9:60",
        "1/1/0000 0:00",
    ]
    malformed = ["3/7/2023", "3/7/23 9:05", "3/7/2023 9:5", "3/7/2023 9:05:00"]
    malformed += ["3/7/2023 9:05\n", "2023-03-07 09:05", ""]
    assert_maps(
        spark, dates.parse_order_time, valid | dict.fromkeys(out_of_range + malformed)
    )


def test_date_parsers_accept_only_their_feed_format(spark):
    day = date(2023, 3, 7)
    assert_maps(
        spark,
        dates.parse_snapshot_day,
        {"3/7/2023": day, "2023-03-07": None, "3/7/2023 ": None},
    )
    assert_maps(
        spark,
        dates.parse_rate_day,
        {"2023-03-07": day, "2023-3-7": None, "2023-03-07T00": None},
    )


def test_timestamp_arithmetic_ignores_daylight_saving(spark):
    dst_gap_ts = datetime(2023, 3, 12, 2, 30)
    midnight = expr("TIMESTAMP_NTZ '2023-03-12 00:00:00'")
    assert_maps(
        spark, dates.hour_start, {dst_gap_ts: datetime(2023, 3, 12, 2)}, "timestamp_ntz"
    )
    assert_maps(
        spark,
        lambda ts: dates.seconds_between(midnight, ts),
        {dst_gap_ts: 9000},
        "timestamp_ntz",
    )
    assert_maps(
        spark,
        dates.weekday_name,
        {date(2023, 3, 12): "Sunday", date(2023, 3, 13): "Monday"},
        "date",
    )


def test_round_amount_matches_numpy(spark):
    rng = np.random.default_rng(1)
    amounts = [
        0.03125,
        *(
            rng.uniform(0, 500, 5000).round(2) * rng.uniform(0, 2, 5000).round(3)
        ).tolist(),
    ]
    expected = dict(zip(amounts, np.round(amounts, 4).tolist(), strict=True))
    assert expected[0.03125] == 0.0312
    assert_maps(spark, lambda name: money.round_amount(col(name)), expected, "double")


def test_sums_are_exact_and_half_cents_round_away_from_zero(spark):
    groups = {
        "half": [1.0, 0.005],
        "negative": [-1.005],
        "huge": [1e16, 0.0001, -1e16],
        "none": [None, float("nan")],
    }
    df = make_df(
        spark,
        "name string, amount double",
        [(name, value) for name in groups for value in groups[name]],
    )
    total = money.exact_sum("amount")
    assert set(
        rows(
            df.groupBy("name").agg(
                total, money.round_to_cents(total), money.total_usd("amount")
            )
        )
    ) == {
        ("half", Decimal("1.005"), 1.01, 1.005),
        ("negative", Decimal("-1.005"), -1.01, -1.005),
        ("huge", Decimal("0.0001"), 0.0, 0.0001),
        ("none", None, None, 0.0),
    }
