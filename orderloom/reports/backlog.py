"""End-of-day backlog of order lines awaiting payment or shipment, reconstructed from the change feed.

To avoid exploding a line into one row per open day, it emits a positive delta when it opens and a negative delta
when it closes. The backlog is the running sum of those deltas.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    greatest,
    inline,
    lead,
    lit,
    struct,
    when,
)

from orderloom.cleaning.faults import filter_valid_lines
from orderloom.cleaning.orders import LINE_KEY, price_lines
from orderloom.functions.money import exact_sum
from orderloom.incremental.deliveries import winning_deliveries
from orderloom.operators.timelines import fill_days
from orderloom.sources.scratch import materialize

OPEN_STATUSES = ("created", "paid")
_MEASURES = ("line_count", "order_count", "open_usd", "overdue_lines")


def _compute_backlog_deltas(intervals: DataFrame, overdue_days: int) -> DataFrame:
    """Compute measure deltas per order, status and ``snapshot_date``. A line is open from ``since`` to ``until``."""

    def build_delta(day: Column, lines: int, overdue: int) -> Column:
        return struct(
            day.alias("snapshot_date"),
            lit(lines).alias("lines"),
            lit(overdue).alias("overdue"),
        )

    since, until = col("since"), col("until")
    overdue_start = greatest(since, date_add("order_date", overdue_days + 1))
    overdue_end = when(until.isNotNull(), greatest(overdue_start, until))
    events = (
        build_delta(since, 1, 0),
        build_delta(until, -1, 0),
        build_delta(overdue_start, 0, 1),
        build_delta(overdue_end, 0, -1),
    )
    deltas = intervals.select(
        "order_id", "status", "revenue_usd", inline(array(*events))
    ).dropna(subset="snapshot_date")
    order_deltas = deltas.groupBy("order_id", "status", "snapshot_date").agg(
        F.sum("lines").alias("line_count"),
        coalesce(exact_sum(col("lines") * col("revenue_usd")), lit(0)).alias(
            "open_usd"
        ),
        F.sum("overdue").alias("overdue_lines"),
    )
    open_lines = F.sum("line_count").over(
        Window.partitionBy("order_id", "status").orderBy("snapshot_date")
    )
    is_open = open_lines > 0
    was_open = open_lines - col("line_count") > 0
    return order_deltas.withColumn(
        "order_count", is_open.cast("long") - was_open.cast("long")
    )


def open_order_backlog(
    deliveries: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    rates: DataFrame,
    overdue_days: int = 7,
) -> DataFrame:
    """Compute end-of-day line count, order count, value and overdue count of valid lines in each open status.

    Changes apply by event time, however late they arrive; changes without an event time are dropped. The output spans
    the first change to the last. A line is overdue once more than ``overdue_days`` have passed since its order date.
    """
    dated = deliveries.withColumn("since", col("changed_at").cast("date")).dropna(
        subset="since"
    )
    changes = materialize(winning_deliveries(dated, by=["since"]), "daily-changes")
    intervals = changes.withColumn(
        "until", lead("since").over(Window.partitionBy(*LINE_KEY).orderBy("since"))
    )
    intervals = filter_valid_lines(
        price_lines(
            intervals.where(col("status").isin(*OPEN_STATUSES)),
            customers,
            products,
            rates,
        )
    )

    grouped_deltas = _compute_backlog_deltas(intervals, overdue_days).groupBy(
        "status", "snapshot_date"
    )
    daily_deltas = grouped_deltas.agg(*[F.sum(name).alias(name) for name in _MEASURES])
    filled = fill_days(
        daily_deltas,
        "status",
        "snapshot_date",
        changes.select(col("since").alias("snapshot_date")),
    )
    window = Window.partitionBy("status").orderBy("snapshot_date")
    backlog = filled.select(
        "snapshot_date",
        "status",
        *[F.sum(name).over(window).alias(name) for name in _MEASURES]
    )
    return backlog.where(col("line_count") > 0).withColumn(
        "open_usd", col("open_usd").cast("double")
    )
