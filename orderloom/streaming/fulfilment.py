"""Match payments to shipments in the change feed.

A stream-stream outer join would delay unshipped payments until the watermark passes, and would drop late events.
Instead, each payment is written immediately and matched once its shipment is available, whichever arrives first.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, explode, lit, make_dt_interval, when
from pyspark.sql.streaming import StreamingQuery

from orderloom.cleaning.orders import LINE_KEY
from orderloom.functions.dates import month_start, seconds_between, time_bucket
from orderloom.operators.joins import lookup
from orderloom.reports.change_feed import extract_status_events
from orderloom.sources.scratch import materialize
from orderloom.sources.store import TableStore, Transaction
from orderloom.streaming.runner import first_seen, write_stream_to_store

EVENTS = "events"
PAYMENTS = "payments"


def match_shipments(events: DataFrame, within_hours: int = 72) -> DataFrame:
    """Match each payment to the first shipment of its order line within ``within_hours``.

    ``events`` must contain deduplicated 'paid' and 'shipped' events. They are assigned to time buckets of
    ``within_hours``, and each shipment is replicated to the preceding bucket. A single descending window per order
    line and bucket then finds every match, avoiding a many-to-many join between payments and shipments.
    """
    max_wait_seconds = within_hours * 3600
    is_shipment = col("status") == "shipped"
    bucket = time_bucket("changed_at", max_wait_seconds)
    bucketed = events.withColumn(
        "slice",
        explode(when(is_shipment, array(bucket - 1, bucket)).otherwise(array(bucket))),
    )
    desc_window = Window.partitionBy(*LINE_KEY, "slice").orderBy(desc("changed_at"))
    matched = bucketed.withColumn(
        "next_shipment", F.min(when(is_shipment, col("changed_at"))).over(desc_window)
    )
    wait_seconds = seconds_between("changed_at", "next_shipment")
    return matched.where(col("status") == "paid").select(
        *LINE_KEY,
        col("changed_at").alias("paid_at"),
        when(wait_seconds <= max_wait_seconds, col("next_shipment")).alias(
            "shipped_at"
        ),
        when(wait_seconds <= max_wait_seconds, wait_seconds.cast("double")).alias(
            "wait_seconds"
        ),
    )


def track_shipments(
    deliveries: DataFrame,
    store: TableStore,
    within_hours: int = 72,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain one row per payment, with its shipment if one followed within ``within_hours``.

    Each micro-batch recomputes only the order lines it affects.
    """

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        new_events = materialize(
            batch_df.withColumn("month", month_start("changed_at")),
            "new-events",
            store.spark,
        )
        txn.append(EVENTS, new_events, partition_by="month")
        lookback_start = F.min("changed_at") - make_dt_interval(hours=lit(within_hours))
        recent_events = txn.read(EVENTS).where(
            col("month") >= new_events.agg(month_start(lookback_start)).first()[0]
        )
        affected_events = lookup(
            recent_events,
            new_events.select(*LINE_KEY).distinct(),
            LINE_KEY,
            "left_semi",
        )
        txn.upsert(
            PAYMENTS,
            [*LINE_KEY, "paid_at"],
            match_shipments(affected_events, within_hours),
        )

    events = extract_status_events(deliveries).where(
        col("status").isin("paid", "shipped")
    )
    return write_stream_to_store(first_seen(events), store, process_batch, every)
