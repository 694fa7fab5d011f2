"""Row numbers, running totals and exact percentiles over tables too large for one task.

A window over a whole table or group runs in a single task. These operators instead split the sorted rows into ranges
of similar size, compute within each range, and add an offset for the preceding ranges. Only a summary with one row
per range is ever processed in a single task.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import takewhile

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    ceil,
    col,
    collect_set,
    floor,
    from_json,
    get,
    isnull,
    lit,
    monotonically_increasing_id,
    row_number,
    size,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    transform,
    when,
)

from orderloom.functions import ColumnOrName
from orderloom.operators.joins import lookup
from orderloom.operators.layout import estimate_partition_count
from orderloom.sources.scratch import materialize

_RANGES_PER_PARTITION = 4
_SAMPLES_PER_RANGE = 16


def _range_partition_and_sort(
    rows: DataFrame, order: Sequence[ColumnOrName]
) -> DataFrame:
    """Add ``_range`` and ``_slot``, both increasing in sort order; ``_slot`` is consecutive within a range.

    Range bounds are sampled and differ between evaluations, so the result is materialized before use.
    """
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    position_cols = {
        "_range": spark_partition_id(),
        "_slot": monotonically_increasing_id(),
    }
    return materialize(sorted_rows.withColumns(position_cols), "sorted")


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _estimate_sort_partitions(rows: DataFrame, row_count: int) -> int:
    """Return the session's shuffle partition count, increased if partitions would be too large to sort in memory."""
    return max(
        _get_shuffle_partitions(rows),
        estimate_partition_count(rows.sparkSession, row_count),
    )


def sample_for_range_bounds(rows: DataFrame, row_count: int | None = None) -> DataFrame:
    """Sample enough rows to compute balanced range bounds: a few dozen per sort partition."""
    row_count = rows.count() if row_count is None else row_count
    sample_size = (
        _SAMPLES_PER_RANGE
        * _RANGES_PER_PARTITION
        * _estimate_sort_partitions(rows, row_count)
    )
    return rows.sample(min(sample_size / max(row_count, 1), 1.0), seed=0)


def _build_range_assigner(
    sample: DataFrame, columns: Sequence[str], num_ranges: int
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that adds ``_range`` in ``columns`` order by binary search over eagerly computed bounds."""
    sort_key = struct(
        *[
            field
            for name in columns
            for field in (isnull(name).alias(f"no_{name}"), col(name))
        ]
    )
    keys = sample.select(sort_array(collect_set(sort_key)).alias("keys"))
    step = ceil(size("keys") / num_ranges)
    boundary_keys = F.filter("keys", lambda _, index: (index + 1) % step == 0)
    bounds = keys.select(
        transform(boundary_keys, lambda bound: to_json(bound))
    ).first()[0]

    def assign_range(rows: DataFrame) -> DataFrame:
        rows = rows.withColumns({"_key": sort_key, "_range": lit(0)})
        for power in reversed(range(len(bounds).bit_length())):
            # Pass this step's bounds as JSON so the plan has one literal instead of one expression per bound.
            bounds_json = ",".join(bounds[2**power - 1 :: 2 ** (power + 1)])
            midpoint = get(
                from_json(lit(f"[{bounds_json}]"), keys.schema["keys"].dataType),
                "_range",
            )
            rows = rows.withColumn(
                "_range",
                2 * col("_range") + when(col("_key") > midpoint, 1).otherwise(0),
            )
        return rows.drop("_key")

    return assign_range


def number_rows(
    rows: DataFrame,
    order: Sequence[str],
    name: str,
    sample: DataFrame | None = None,
    keys: DataFrame | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Prepend a column ``name`` of consecutive row numbers from 1, ascending by ``order`` with nulls last.

    Ties get consecutive numbers. Nothing is materialized: rows are counted per range and sorted once. If ``rows`` is
    expensive to compute, two cheaper DataFrames with the same leading ``order`` columns can be supplied. Range bounds
    come from ``sample``, which may be approximate, and range counts from ``keys``, which must have one row per input
    row. Passing an approximate ``row_count`` avoids a count to size the sort.
    """
    row_count = rows.count() if row_count is None else row_count
    sample = sample_for_range_bounds(rows, row_count) if sample is None else sample
    num_partitions = _estimate_sort_partitions(rows, row_count)
    range_cols = list(takewhile(lambda column: column in sample.columns, order))
    assign_range = _build_range_assigner(
        sample, range_cols, _RANGES_PER_PARTITION * num_partitions
    )
    range_counts = (
        assign_range(rows if keys is None else keys).groupBy("_range").count()
    )
    preceding_count = F.sum("count").over(Window.orderBy("_range")) - col("count")
    # Safe to broadcast: only a few rows per shuffle partition, regardless of table size.
    offsets = broadcast(range_counts.select("_range", preceding_count.alias("_before")))
    local_row_number = row_number().over(
        Window.partitionBy("_range").orderBy(*map(asc_nulls_last, order))
    )
    ranged = assign_range(rows)
    if num_partitions > _get_shuffle_partitions(rows):
        ranged = ranged.repartition(num_partitions, "_range")
    numbered = ranged.withColumn("_place", local_row_number).join(
        offsets, "_range", "left"
    )
    return numbered.select((col("_before") + col("_place")).alias(name), *rows.columns)


def running_totals(
    rows: DataFrame,
    order: Sequence[ColumnOrName],
    weights: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """For each weight column ``w``, add its inclusive cumulative sum ``w_so_far`` and its group total ``w_total``.

    Sums restart for each ``by`` group. A group may span any number of ranges.
    """
    ranged = _range_partition_and_sort(rows, [*by, *order])
    range_keys = [*by, "_range"]
    group_window = Window.partitionBy(*by)
    subtotals = ranged.groupBy(*range_keys).agg(
        *[F.sum(name).alias(name) for name in weights]
    )
    offsets = subtotals.select(
        *range_keys,
        *[
            (F.sum(name).over(group_window.orderBy("_range")) - col(name)).alias(
                f"_{name}_before"
            )
            for name in weights
        ],
        *[F.sum(name).over(group_window).alias(f"{name}_total") for name in weights],
    )
    running_window = (
        Window.partitionBy(*range_keys)
        .orderBy("_slot")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return lookup(ranged, offsets, range_keys, null_safe=True).select(
        *rows.columns,
        *[
            (col(f"_{name}_before") + F.sum(name).over(running_window)).alias(
                f"{name}_so_far"
            )
            for name in weights
        ],
        *[f"{name}_total" for name in weights],
    )


def exact_percentiles(
    histogram: DataFrame,
    by: Sequence[str],
    value_col: str,
    fractions: Mapping[str, float],
    count_col: str = "count",
) -> DataFrame:
    """Compute exact percentiles per group from a histogram of value counts, one column per entry in ``fractions``.

    For n sorted values indexed from 0, a percentile is at position (n - 1) * fraction, linearly interpolated between
    adjacent values. Spark's ``percentile`` gives the same result but holds a whole group in memory.
    """
    cumulative = running_totals(
        histogram.select(*by, value_col, count_col), [value_col], [count_col], by
    )
    running_count = col(f"{count_col}_so_far")
    group_size = col(f"{count_col}_total")

    def get_value_at(position: Column) -> Column:
        return F.max(
            when(
                (running_count - col(count_col) <= position)
                & (position < running_count),
                col(value_col),
            )
        )

    def compute_percentile(fraction: float) -> Column:
        position = (group_size - 1) * float(fraction)
        lower = get_value_at(floor(position))
        upper = get_value_at(ceil(position))
        return lower + (upper - lower) * F.max(position - floor(position))

    return cumulative.groupBy(*by).agg(
        *[
            compute_percentile(fraction).alias(name)
            for name, fraction in fractions.items()
        ]
    )
