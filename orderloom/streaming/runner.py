"""Helpers for writing a stream to a table store with exactly-once semantics."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from orderloom.session import is_local_mode, session_defaults
from orderloom.sources.files import join_path
from orderloom.sources.scratch import working_space
from orderloom.sources.store import TableStore, Transaction

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_MIN_CLUSTER_STATE_PARTITIONS = 200


def _start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    interval: str | None,
) -> StreamingQuery:
    num_partitions = spark.sparkContext.defaultParallelism
    if not is_local_mode(spark):
        num_partitions = max(num_partitions, _MIN_CLUSTER_STATE_PARTITIONS)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with session_defaults(
        spark, {**_STATE_SETTINGS, "spark.sql.shuffle.partitions": str(num_partitions)}
    ):
        return writer.option("checkpointLocation", checkpoint_dir).start()


def write_stream_to_store(
    stream: DataFrame,
    store: TableStore,
    process_batch: Callable[[Transaction, DataFrame], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with one transaction per micro-batch.

    ``process_batch`` must read its batch exactly once. The query processes the available data and stops, or keeps
    running if given a trigger ``interval`` such as '1 minute'. It checkpoints to the store, so a restart resumes from
    there. The batch id is committed with the tables, so a batch replayed after a failure is not applied twice.
    """

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id < store.last_batch:
            raise RuntimeError(
                f"The tables under {store.root} are ahead of the stream's saved progress"
            )
        if batch_id == store.last_batch:
            # Spark commits a batch's state only if the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with working_space(), store.transaction(batch_id) as txn:
            process_batch(txn, batch_df)

    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch_once)
    return _start_query(
        store.spark, writer, join_path(store.root, "_progress", "tables"), interval
    )


def write_stream_to_parquet(
    stream: DataFrame, store: TableStore, name: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that appends a stateless stream to the plain Parquet directory ``name`` under the store root."""
    writer = stream.writeStream.format("parquet").option(
        "path", join_path(store.root, name)
    )
    return _start_query(
        store.spark, writer, join_path(store.root, "_progress", name), interval
    )


def first_seen(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each row in the batch where it first arrives. Use with ``write_stream_to_store``.

    ``dropDuplicates`` shuffles every duplicate, so a heavily duplicated row skews one task. Partial aggregation
    combines duplicates before the shuffle instead. Update mode emits every row that a batch touches, and a row is new
    if its minimum and maximum batch timestamps are equal.
    """
    grouped = stream.withColumn("_batch_time", current_timestamp()).groupBy(
        *stream.columns
    )
    return (
        grouped.agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .where("_is_new")
        .drop("_is_new")
    )


def add_to_totals(
    txn: Transaction, name: str, keys: Sequence[str], increments: DataFrame
) -> None:
    """Add a batch's sums to a running totals table. The table is fully rewritten, so its keys should be time-based."""
    if name in txn:
        sums = [
            F.sum(column).alias(column)
            for column in increments.columns
            if column not in keys
        ]
        increments = increments.unionByName(txn.read(name)).groupBy(*keys).agg(*sums)
    txn.overwrite(name, increments)
