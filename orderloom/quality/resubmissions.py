"""Detect orders that were likely resubmitted under a new order id.

Matching avoids pairwise comparison by fingerprinting each order's content: all lines, products only, and each
leave-one-out subset of lines. Orders that share a fingerprint are equal apart from what it omits, so an order's
match is the previous order in time with the same fingerprint.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    count_distinct,
    greatest,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from orderloom.functions.dates import seconds_between, time_bucket
from orderloom.operators.candidates import split_by_bloom_filter
from orderloom.operators.joins import lookup
from orderloom.operators.layout import KeyLayout
from orderloom.operators.timelines import with_previous
from orderloom.sources.scratch import materialize

# Match kinds, ordered from most to least similar.
MATCH_KINDS = ("same_lines", "same_products", "one_line_differs")
_SAME_LINES, _SAME_PRODUCTS, _ONE_LINE_DIFFERS = range(3)
# Minimum number of shared lines for a non-exact match.
_MIN_SHARED_LINES = 2
# Lower bound on the assumed history length, since a few hours of data cannot establish routine ordering.
_MIN_HISTORY_MINUTES = 7 * 24 * 60

_ORDER_KEY = ("cust_id", "order_id")
_CONTENT_KEY = ("cust_id", "kind", "fingerprint")


def _aggregate_order_lines(rows: DataFrame, layout: KeyLayout) -> DataFrame:
    """Return the earliest timestamp and min/max quantity per order and product, with each order's lines co-located."""

    def aggregate_lines(df: DataFrame) -> DataFrame:
        return df.groupBy(*_ORDER_KEY, "prod_id").agg(
            F.min("line_ts").alias("line_ts"),
            F.min("least").alias("least"),
            F.max("most").alias("most"),
        )

    keyed = rows.dropna(subset=[*_ORDER_KEY, "prod_id"])
    lines = keyed.selectExpr(
        *_ORDER_KEY,
        "prod_id",
        "order_ts AS line_ts",
        "quantity AS least",
        "quantity AS most"
    )
    return aggregate_lines(layout.gather(lines, "cust_id", combine=aggregate_lines))


def _compute_fingerprints(lines: DataFrame) -> DataFrame:
    """Compute each order's fingerprints. Hashes are combined with XOR so that a single line can be removed."""
    order_window = Window.partitionBy(*_ORDER_KEY)
    line_hash = xxhash64("prod_id", "least", "most")
    order_aggs = {
        "order_ts": F.min("line_ts"),
        "line_count": count("*"),
        "all_lines": bit_xor(line_hash),
        "all_products": bit_xor(xxhash64("prod_id")),
        "first_product": F.min("prod_id"),
    }
    line_count = col("line_count")
    order_hash = col("all_lines")

    def build_fingerprint(condition: Column, kind: int, fingerprint: Column) -> Column:
        return when(
            condition, struct(lit(kind).alias("kind"), fingerprint.alias("fingerprint"))
        )

    # Emit order-level fingerprints only once, on the order's first line.
    is_first_line = col("prod_id") == col("first_product")
    is_comparable = is_first_line & (line_count >= _MIN_SHARED_LINES)
    fingerprints = array(
        build_fingerprint(is_first_line, _SAME_LINES, order_hash),
        build_fingerprint(is_comparable, _ONE_LINE_DIFFERS, order_hash),
        build_fingerprint(is_comparable, _SAME_PRODUCTS, col("all_products")),
        build_fingerprint(
            line_count > _MIN_SHARED_LINES,
            _ONE_LINE_DIFFERS,
            order_hash.bitwiseXOR(line_hash),
        ),
    )
    enriched = lines.withColumns(
        {name: expr.over(order_window) for name, expr in order_aggs.items()}
    )
    return enriched.select(
        *_ORDER_KEY, "order_ts", line_count, inline(fingerprints)
    ).where(col("kind").isNotNull())


def _find_duplicate_candidates(fingerprints: DataFrame) -> DataFrame:
    """Return all duplicated fingerprints, plus a few Bloom filter false positives. Only hashes are shuffled."""
    hashed = fingerprints.withColumn("content", xxhash64(*_CONTENT_KEY))
    hashes = hashed.select("content")
    duplicate_hashes = (
        KeyLayout.of(hashes, "content").counted(hashes).where(col("count") > 1)
    )
    candidates, _ = split_by_bloom_filter(
        hashed, materialize(duplicate_hashes.select("content"), "contents")
    )
    return candidates.drop("content")


def match_resubmitted_orders(
    rows: DataFrame,
    within_minutes: int = 60,
    routine_threshold: float = 0.001,
    layout: KeyLayout | None = None,
) -> DataFrame:
    """Match each resubmitted order to an original placed by the same customer in the previous ``within_minutes``.

    ``rows`` are timestamped order rows; duplicates do not affect the result. ``match_kind`` is the closest of
    ``MATCH_KINDS`` that applies, and the original is the latest order with that kind of match.

    ``chance`` is the probability of a routine reorder: the fraction of the feed's time buckets, each as long as the
    window, in which the customer orders that content. Two buckets are excluded because one burst of retries can span
    both. A match is flagged ``is_routine`` when ``chance`` exceeds ``routine_threshold``.

    If no ``layout`` by order id is given, one is computed from the rows.
    """
    lines = _aggregate_order_lines(rows, layout or KeyLayout.of(rows, "order_id"))
    fingerprints = materialize(_compute_fingerprints(lines), "fingerprints")
    candidates = _find_duplicate_candidates(fingerprints)
    span_minutes = fingerprints.agg(
        seconds_between(F.min("order_ts"), F.max("order_ts")).cast("double") / 60
    ).first()[0]
    bucket_minutes = max(within_minutes, 1)
    other_buckets = greatest(
        count_distinct(time_bucket("order_ts", 60 * bucket_minutes)) - 2, lit(0)
    )
    routine_probability = (
        other_buckets * bucket_minutes / max(span_minutes or 0, _MIN_HISTORY_MINUTES)
    )
    stats = candidates.groupBy(*_CONTENT_KEY).agg(
        count("*").alias("count"), routine_probability.alias("chance")
    )

    duplicates = lookup(
        candidates,
        materialize(stats.where(col("count") > 1), "repeats"),
        _CONTENT_KEY,
        "inner",
    )
    sort_cols = ["order_ts", "order_id"]
    matches = with_previous(
        duplicates,
        _CONTENT_KEY,
        sort_cols,
        struct(*sort_cols, "line_count"),
        "original",
    )
    matches_in_window = matches.where(
        seconds_between("original.order_ts", "order_ts") <= within_minutes * 60
    )
    best_match = F.max(
        struct((-col("kind")).alias("closeness"), "original", "chance", "kind")
    ).alias("match")
    return (
        matches_in_window.groupBy("order_id", "cust_id", "order_ts", "line_count")
        .agg(best_match)
        .withColumns(
            {
                "original_order_id": col("match.original.order_id"),
                "original_ts": col("match.original.order_ts"),
                "original_line_count": col("match.original.line_count"),
                "match_kind": lit(list(MATCH_KINDS))[col("match.kind")],
                "chance": col("match.chance"),
                "is_routine": col("match.chance") > routine_threshold,
            }
        )
        .drop("match")
    )
