"""Mix sources according to target weights that change over the course of training."""

from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    forall,
    get,
    greatest,
    isnan,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    row_number,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from orderloom.llm.corpus import WORD_PATTERN, Corpus, store, text_or_empty
from orderloom.operators.joins import lookup
from orderloom.operators.ordering import running_totals

# Tier weights at the start, middle and end of training. The tiers average 1, 2 and 3, and always sum to 6.
_TIER_WEIGHTS = ((1.5, 1.0, 0.5), (2.5, 2.0, 1.5), (2.0, 3.0, 4.0))


def build_tiered_schedules(documents: DataFrame) -> DataFrame:
    """Assign schedules with mean weights of 1, 2 and 3 round-robin to sources in code point order, nulls last.

    The two lower tiers decay during training, and their share shifts to the highest tier.
    """
    tier = (
        row_number().over(Window.orderBy(col("source").asc_nulls_last())) - 1
    ) % len(_TIER_WEIGHTS)
    weights = array(*[lit(list(schedule)) for schedule in _TIER_WEIGHTS])[tier]
    return documents.select("source").distinct().withColumn("weights", weights)


def _knot_count(schedules: DataFrame) -> int:
    is_valid = forall(
        "weights", lambda weight: weight.isNotNull() & (weight >= 0) & ~isnan(weight)
    )
    sizes = schedules.select(
        when(is_valid, size("weights")).otherwise(0).alias("size"), "source"
    )
    min_knots, max_knots, n_duplicates = sizes.agg(
        F.min("size"), F.max("size"), count("*") - count_distinct(struct("source"))
    ).first()
    if n_duplicates or min_knots != max_knots or min_knots in (0, 1):
        raise ValueError(
            "Give each source one schedule, all with the same number (two or more) of weights from 0 up"
        )
    return max_knots or 2


def _cumulative_trapezoid(values: list[Column]) -> list[Column]:
    """Return the cumulative integral of evenly spaced values using the trapezoidal rule."""
    return list(
        accumulate(
            [(left + right) / 2 for left, right in pairwise(values)], initial=lit(0.0)
        )
    )


def _with_targets(sources: DataFrame, budget: float, max_repeats: int) -> DataFrame:
    """Allocate the word budget by ``weight``, redistributing any excess over a source's cap (water-filling).

    Sources saturate in order of cap per unit weight. For each source, ``level`` is the remaining words per unit weight
    if all earlier sources are capped. It rises across saturated sources and falls afterwards, so its maximum is the
    final allocation level.
    """
    weight = col("weight")
    global_window = Window.partitionBy()
    cap = when(weight > 0, max_repeats * col("source_size")).otherwise(0)
    saturation_window = Window.orderBy(try_divide(cap, weight), "source")
    allocated = (
        F.sum(cap).over(saturation_window.rowsBetween(Window.unboundedPreceding, 0))
        - cap
    )
    remaining_weight = F.sum(weight).over(
        Window.orderBy(try_divide(cap, weight).desc(), desc("source"))
    )
    level = try_divide(
        budget * F.sum("source_size").over(global_window) - allocated, remaining_weight
    )
    target = least(cap.cast("double"), weight * F.max("level").over(global_window))
    return sources.withColumn("level", level).withColumn("target", target)


def _build_demand_curves(
    sizes: DataFrame, schedules: DataFrame, budget: float, max_repeats: int
) -> DataFrame:
    """Compute each source's ``target``, plus per-knot ``rate`` and cumulative ``demand`` for it and the whole mix."""
    knots = range(_knot_count(schedules))
    weights = [
        coalesce(col("weights")[knot].cast("double"), lit(0.0)) for knot in knots
    ]
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = lookup(
        sources, schedules.select("source", "weights"), "source", null_safe=True
    )
    sources = _with_targets(
        sources.withColumn("weight", _cumulative_trapezoid(weights)[-1]),
        budget,
        max_repeats,
    )

    rates = [
        coalesce(try_divide(weight * col("target"), "weight"), lit(0.0))
        for weight in weights
    ]
    sources = sources.withColumns(
        {"rate": array(*rates), "demand": array(*_cumulative_trapezoid(rates))}
    )
    # Sum in a fixed order to keep floating-point results deterministic.
    mix_window = Window.orderBy("source").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    mix_curves = [
        array(*[F.sum(col(curve)[knot]).over(mix_window) for knot in knots]).alias(
            f"mix_{curve}"
        )
        for curve in ("rate", "demand")
    ]
    return sources.select(
        "source", "source_size", "target", "rate", "demand", *mix_curves
    )


def _schedule_position(supplied: Column) -> Column:
    """Return the mix's cumulative demand at the time the source's own demand reaches ``supplied`` words."""
    knot = (
        least(
            size(F.filter("demand", lambda demand: demand <= supplied)),
            size("demand") - 1,
        )
        - 1
    )
    remainder = supplied - col("demand")[knot]
    rate = col("rate")[knot]
    # Demand is quadratic in time between knots. This form of the quadratic formula also handles a constant rate.
    final_rate = sqrt(
        greatest(rate * rate + 2 * (col("rate")[knot + 1] - rate) * remainder, lit(0.0))
    )
    time = coalesce(try_divide(2 * remainder, rate + final_rate), lit(0.0))
    mix_rate = col("mix_rate")[knot]
    return col("mix_demand")[knot] + time * (
        mix_rate + time * (col("mix_rate")[knot + 1] - mix_rate) / 2
    )


class Curriculum:
    """A training order that samples words from each ``source`` at its scheduled rate.

    ``schedules`` holds each ``source`` and its ``weights`` at evenly spaced knots from the start to the end of training,
    interpolated linearly. The mix contains ``budget`` times the corpus word count, allocated in proportion to each
    schedule's integral. A source is capped at ``max_repeats`` epochs; the excess is redistributed to the others.

    Each source is read in an order determined by ``seed``, restarting when exhausted. A document is scheduled when
    the source's cumulative demand reaches the document's midpoint, so a source misses its target by at most half a
    document. The document's position is the cumulative demand of the whole mix at that time, in words.

    Null is treated as a separate source. Sources without a schedule, and null or blank texts, are never sampled.
    Duplicate rows are separate documents regardless of ``doc_id``, and empty input gives empty output. A source
    may span any number of partitions; only the per-source summary is processed in a single partition.
    """

    def __init__(
        self,
        documents: DataFrame,
        schedules: DataFrame,
        budget: float = 1.0,
        max_repeats: int = 3,
        seed: int = 0,
    ):
        self._corpus = Corpus(documents)
        word_count = (
            regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("size")
        )
        sizes = store(self._corpus.select("doc_id", "source", word_count), "sizes")
        curves = store(
            _build_demand_curves(sizes, schedules, budget, max_repeats), "demand"
        )

        # A unique row ID lets range partitioning split duplicate rows across partitions.
        with_row_id = sizes.withColumn("row", monotonically_increasing_id())
        with_totals = running_totals(
            with_row_id,
            [xxhash64("key", lit(seed)), "key", "row"],
            ["size"],
            by=["source"],
        )
        midpoint = col("size_so_far") - col("size") / 2
        epoch_offsets = transform(
            sequence(lit(0), lit(max_repeats - 1)),
            lambda n: n * col("source_size") + midpoint,
        )
        sampled_offsets = F.filter(
            epoch_offsets,
            lambda supplied: (supplied < col("target")) & (col("size") > 0),
        )
        self._placed = lookup(with_totals, curves, "source", null_safe=True).select(
            *sizes.columns,
            "source_size",
            "target",
            transform(sampled_offsets, _schedule_position).alias("positions"),
        )

    def plan(self) -> DataFrame:
        """Return one row per document, globally sorted by first position, with unsampled documents last.

        The columns are ``doc_id``, ``source``, ``size`` in words, the source's ``source_size`` and ``target``,
        the document's ``positions``, and ``taken``, the total words sampled from it.
        """
        plan_df = self._placed.withColumn("taken", col("size") * size("positions"))
        return plan_df.orderBy(get("positions", 0).asc_nulls_last(), "key").drop("key")

    def documents(self) -> DataFrame:
        """Return the training mix, with one row each time a document is sampled, globally sorted by ``position``.

        An existing ``position`` column is overwritten. Ties are broken deterministically.
        """
        occurrences = self._placed.select("key", explode("positions").alias("position"))
        return self._corpus.fetch(store(occurrences, "turns")).orderBy(
            "position", "source"
        )
