"""Merge dated customer snapshots into one current record per customer."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct, when

from orderloom.functions.dates import parse_snapshot_day
from orderloom.functions.text import empty_to_null, lower_trimmed, upper_trimmed
from orderloom.operators.columns import with_column_once

ATTRIBUTES = ("country", "region", "customer_type", "zip", "is_active")
RAW_ATTRIBUTES = ("country", "region", "cust_type", "zip", "active")


def parse_snapshots(raw_customers: DataFrame) -> DataFrame:
    """Return snapshots that have a customer id, with ``created_at`` parsed as a date (null if unparseable)."""
    snapshots = raw_customers.where(col("cust_id").isNotNull())
    snapshots = snapshots.withColumns(
        {name: empty_to_null(name) for name in RAW_ATTRIBUTES}
    )
    return with_column_once(snapshots, "created_at", parse_snapshot_day("created_at"))


def normalized_attributes(get_raw_value: Callable[[str], Column]) -> list[Column]:
    """Return the normalised ``ATTRIBUTES``. ``get_raw_value`` maps a raw attribute name to its source expression."""
    return [
        upper_trimmed(get_raw_value("country")).alias("country"),
        lower_trimmed(get_raw_value("region")).alias("region"),
        lower_trimmed(get_raw_value("cust_type")).alias("customer_type"),
        get_raw_value("zip").alias("zip"),
        (lower_trimmed(get_raw_value("active")) == "y").alias("is_active"),
    ]


def latest_attribute_aggs() -> list[Column]:
    """Return aggregates over parsed snapshots for each attribute's latest value, normalised, or null if never set.

    A null in a newer snapshot falls back to the older value. Undated snapshots rank as the newest, and same-day ties
    are broken by the raw attribute values, so the result is independent of row order.
    """
    recency = struct(
        col("created_at").isNull().alias("undated"), "created_at", *RAW_ATTRIBUTES
    )
    return normalized_attributes(
        lambda name: max_by(name, when(col(name).isNotNull(), recency))
    )


def clean_customers(raw_customers: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one current row per customer, with the latest snapshot date and any ``extra_aggs``.

    This is a single aggregation with fixed-size state, so it supports map-side partial aggregation and streaming.
    """
    snapshots = parse_snapshots(raw_customers).groupBy("cust_id")
    customers = snapshots.agg(
        F.max("created_at").alias("created_at"), *latest_attribute_aggs(), *extra_aggs
    )
    return customers.fillna({"is_active": False})
