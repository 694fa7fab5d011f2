"""Joins between a large, skewed fact table and a lookup table of unknown size."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    explode,
    floor,
    getbit,
    greatest,
    lead,
    least,
    lit,
    sequence,
    shiftright,
    unix_date,
)

# An as-of join replicates history rows into time buckets. Buckets are as short as this replication budget allows.
_COPIES_PER_ROW = 4
_EXTRA_COPY_BUDGET = 100_000
# Maximum measured row count for broadcasting a table with a few short columns.
_MOST_BROADCAST_ROWS = 500_000


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join. Use after an explode, where Spark still relies on the pre-explode size estimate."""
    return df.hint("merge")


def _broadcast_if_small(table: DataFrame, row_count: float) -> DataFrame:
    """Broadcast a narrow table based on its row count rather than its source size, unless broadcasting is disabled."""
    broadcast_disabled = table.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return (
        table
        if broadcast_disabled or row_count > _MOST_BROADCAST_ROWS
        else broadcast(table)
    )


def _with_opaque_join_keys(
    df: DataFrame, join_keys: Sequence[str], side: str
) -> tuple[DataFrame, list[str]]:
    """Add copies of the join keys that the optimizer cannot trace to the original columns or their partitioning."""
    opaque_keys = {f"_{side}_{key}": greatest(key, key) for key in join_keys}
    return df.withColumns(opaque_keys), list(opaque_keys)


def lookup(
    facts: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Equi-join ``facts`` to ``table`` on columns of the same name, keeping the join eligible for skew optimization.

    No broadcast is forced, because lookup tables grow with the data. Spark broadcasts the table if it is below the
    session's threshold; otherwise it shuffles both sides, and adaptive query execution (AQE) splits skewed partitions.
    AQE can only do so if neither shuffle is shared. An adjacent aggregation or join on the same key would reuse a
    shuffle and silently send a hot key to a single task, so the join uses opaque copies of the keys.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    facts, fact_keys = _with_opaque_join_keys(facts, join_keys, "fact")
    table, table_keys = _with_opaque_join_keys(table, join_keys, "table")
    key_pairs = [
        (col(left), col(right))
        for left, right in zip(fact_keys, table_keys, strict=True)
    ]
    condition = [
        left.eqNullSafe(right) if null_safe else left == right
        for left, right in key_pairs
    ]
    return facts.join(table.drop(*join_keys), condition, how).drop(
        *fact_keys, *table_keys
    )


def flag_key_exists(
    facts: DataFrame, table: DataFrame, key: str, name: str
) -> DataFrame:
    """Add a boolean column ``name`` indicating whether the integer ``key`` exists in ``table``. Null keys give false.

    The ids are packed into a bitmap, 64 consecutive ids per row. Sequential ids therefore remain broadcastable long
    after the table itself is too large, and sparse ids need no more rows than they would unpacked. Spark cannot
    estimate the bitmap size, so it is measured eagerly.
    """
    word_index = shiftright(key, 6)
    bit_index = col(key).bitwiseAND(63).cast("int")
    bitmask = bit_or(call_function("shiftleft", lit(1).cast("long"), bit_index)).alias(
        "_bits"
    )
    bitmap = table.groupBy(word_index.alias("_word")).agg(bitmask)
    bitmap = _broadcast_if_small(
        bitmap, table.agg(approx_count_distinct(word_index)).first()[0]
    )
    joined = lookup(facts.withColumn("_word", word_index), bitmap, "_word")
    return joined.withColumn(name, getbit("_bits", bit_index).eqNullSafe(1)).drop(
        "_word", "_bits"
    )


def bitmap_semi_join(facts: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Return the facts whose integer ``key`` exists in ``table``, using the bitmap lookup in ``flag_key_exists``."""
    return (
        flag_key_exists(facts, table, key, "_known").where(col("_known")).drop("_known")
    )


def asof_join(
    facts: DataFrame,
    history: DataFrame,
    by: str,
    fact_date_col: str,
    history_date_col: str,
) -> DataFrame:
    """Join each fact to the latest ``history`` row with the same ``by`` key on or before its date, regardless of age.

    ``history`` must have at most one row per key and date. Unmatched facts are kept with nulls.

    Each history row is replicated into the time buckets its validity interval overlaps, which turns the search into an
    equi-join on key and bucket. The facts are never sorted or grouped by key. Dense series, such as exchange rates, get
    one-day buckets and thus a single hash probe per fact. Sparse series get longer buckets, which limits replication
    to a small multiple of the table size even if an outlier date is centuries away.

    Statistics on ``history`` are computed eagerly, and the replicated table is broadcast only if it is small.
    """
    history = history.where(col(by).isNotNull() & col(history_date_col).isNotNull())
    valid_from = unix_date(history_date_col)
    stats = history.agg(
        count("*"), approx_count_distinct(by), F.min(valid_from), F.max(valid_from)
    ).first()
    row_count, key_count, first_day, last_day = (stat or 0 for stat in stats)
    key_days = key_count * (last_day - first_day + 1)
    bucket_days = max(
        math.ceil(key_days / (_COPIES_PER_ROW * row_count + _EXTRA_COPY_BUDGET)), 1
    )

    def to_bucket(day: Column) -> Column:
        # Nothing changes after the last history row, so later dates and open-ended intervals share its bucket.
        return floor(least(day, lit(last_day)) / bucket_days)

    intervals = history.withColumn(
        "_until",
        lead(history_date_col).over(Window.partitionBy(by).orderBy(history_date_col)),
    )
    buckets = sequence(to_bucket(valid_from), to_bucket(unix_date("_until") - 1))
    replicated = intervals.withColumn(
        "_dated_bucket", explode(buckets)
    ).withColumnRenamed(by, "_dated_key")
    estimated_rows = row_count + key_days / bucket_days
    replicated = (
        disable_broadcast(replicated)
        if estimated_rows > _MOST_BROADCAST_ROWS
        else _broadcast_if_small(replicated, estimated_rows)
    )
    bucketed = facts.withColumn("_bucket", to_bucket(unix_date(fact_date_col)))

    condition = [
        col(by) == col("_dated_key"),
        col("_bucket") == col("_dated_bucket"),
        col(history_date_col) <= col(fact_date_col),
        col("_until").isNull() | (col(fact_date_col) < col("_until")),
    ]
    return bucketed.join(replicated, condition, "left").drop(
        "_bucket", "_dated_key", "_dated_bucket", "_until"
    )
