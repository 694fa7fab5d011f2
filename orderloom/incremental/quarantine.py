"""Quarantine of invalid order lines, and their release once late-arriving master data makes them valid."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, lit, substring_index, when

from orderloom.cleaning.faults import fault_reason_columns, flag_faults
from orderloom.cleaning.orders import (
    LINE_COLUMNS,
    normalize_order_lines,
    standardize_rows,
)
from orderloom.sources.scratch import materialize, working_space
from orderloom.sources.store import TableStore

ACCEPTED = "accepted_lines"
QUARANTINE = "quarantined_lines"
UNDATED_REASON = "unreadable order date"
_REASON_SEPARATOR = "; "


def _with_reasons(
    lines: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Add ``reasons``, listing all failed validation rules in priority order, or null for a valid line."""
    reasons = when(
        col("is_faulty"), concat_ws(_REASON_SEPARATOR, *fault_reason_columns())
    ).alias("reasons")
    return materialize(
        flag_faults(lines, customers, products).select(*lines.columns, reasons),
        "checked",
    )


def _primary_reason(reasons_col: str) -> Column:
    return substring_index(reasons_col, _REASON_SEPARATOR, 1)


@working_space()
def quarantine_lines(
    store: TableStore, raw_orders: DataFrame, customers: DataFrame, products: DataFrame
) -> None:
    """Overwrite the accepted table with valid lines, and the quarantine table with invalid lines and their reasons.

    Rows without a parseable timestamp cannot be deduplicated, so all of them are quarantined.
    """
    validated = _with_reasons(normalize_order_lines(raw_orders), customers, products)
    undated = standardize_rows(raw_orders).where(col("order_ts").isNull())
    undated = undated.select(*LINE_COLUMNS, lit(UNDATED_REASON).alias("reasons"))
    with store.transaction() as txn:
        txn.overwrite(
            ACCEPTED, validated.where(col("reasons").isNull()).select(*LINE_COLUMNS)
        )
        txn.overwrite(
            QUARANTINE, validated.where(col("reasons").isNotNull()).unionByName(undated)
        )


def release_lines(
    store: TableStore, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Revalidate quarantined lines that have a timestamp, and move those that now pass to the accepted table.

    Returns each revalidated line with its ``first_reason``, ``final_reason`` and ``released`` flag.
    """
    quarantined = store.read(QUARANTINE)
    has_timestamp = col("order_ts").isNotNull()
    validated = _with_reasons(
        quarantined.where(has_timestamp).withColumnRenamed("reasons", "old_reasons"),
        customers,
        products,
    )
    is_released = col("reasons").isNull()
    if not validated.where(~col("reasons").eqNullSafe(col("old_reasons"))).isEmpty():
        with store.transaction() as txn:
            txn.append(ACCEPTED, validated.where(is_released).select(*LINE_COLUMNS))
            txn.overwrite(
                QUARANTINE,
                validated.where(~is_released)
                .drop("old_reasons")
                .unionByName(quarantined.where(~has_timestamp)),
            )
    return validated.select(
        *LINE_COLUMNS,
        _primary_reason("old_reasons").alias("first_reason"),
        _primary_reason("reasons").alias("final_reason"),
        is_released.alias("released"),
    )
