"""The SCD Type 2 customer dimension: every version of a customer with its validity range."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, last, lead, row_number, struct, when

from orderloom.cleaning.customers import (
    ATTRIBUTES,
    RAW_ATTRIBUTES,
    normalized_attributes,
    parse_snapshots,
)
from orderloom.operators.joins import asof_join


def combine_updates(updates: DataFrame) -> DataFrame:
    """Merge daily updates into one row per customer and day. The merge is commutative and associative."""
    return updates.groupBy("customer_id", "valid_from").agg(
        *[F.max(name).alias(name) for name in RAW_ATTRIBUTES]
    )


def daily_updates(raw_customers: DataFrame) -> DataFrame:
    """Aggregate dated snapshots into one row per ``customer_id`` and day (``valid_from``).

    Each raw attribute column holds the full snapshot that supplies its value that day, or null if there is none.
    Same-day snapshots are ordered by their raw text, so this is enough state to merge a late-arriving snapshot.
    """
    snapshots = parse_snapshots(raw_customers).where(col("created_at").isNotNull())
    candidate_cols = [
        when(col(name).isNotNull(), struct(*RAW_ATTRIBUTES)).alias(name)
        for name in RAW_ATTRIBUTES
    ]
    key_cols = col("cust_id").alias("customer_id"), col("created_at").alias(
        "valid_from"
    )
    return combine_updates(snapshots.select(*key_cols, *candidate_cols))


def build_versions(updates: DataFrame) -> DataFrame:
    """Build SCD Type 2 versions from daily updates, forward-filling nulls and skipping no-op updates.

    ``valid_to`` is exclusive. The windows process one row per customer and day, regardless of the snapshot count.
    """
    normalized = updates.select(
        "customer_id",
        "valid_from",
        *normalized_attributes(lambda name: col(name)[name]),
    )
    window = Window.partitionBy("customer_id").orderBy("valid_from")
    fill_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = normalized.withColumns(
        {name: last(name, ignorenulls=True).over(fill_window) for name in ATTRIBUTES}
    )
    state = struct(*ATTRIBUTES)
    states = states.fillna({"is_active": False}).withColumn(
        "_same", state.eqNullSafe(lag(state).over(window))
    )

    valid_to = lead("valid_from").over(window)
    return states.where(~col("_same")).select(
        "customer_id",
        row_number().over(window).cast("long").alias("version"),
        "valid_from",
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
        *ATTRIBUTES,
    )


def customer_history(raw_customers: DataFrame) -> DataFrame:
    """Build the version history of every customer. Undated snapshots cannot be ordered and are ignored."""
    return build_versions(daily_updates(raw_customers))


def with_status_at_order(lines: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``status_at_order``, the customer's status as of ``date_key``: 'active', 'inactive' or 'unknown'."""
    versions = history.select("customer_id", "valid_from", "is_active")
    status = (
        when(col("is_active"), "active")
        .when(~col("is_active"), "inactive")
        .otherwise("unknown")
    )
    joined = asof_join(lines, versions, "customer_id", "date_key", "valid_from")
    return joined.select(*lines.columns, status.alias("status_at_order"))
