"""Sample order lines for manual review."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from orderloom.cleaning.faults import flag_faults
from orderloom.cleaning.orders import LINE_COLUMNS, standardize_dated_rows

_SAMPLE_HASH_BITS = 53


def draw_audit_sample(
    raw_orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    valid_fraction: float = 0.01,
    faulty_fraction: float = 0.2,
    seed: int = 0,
) -> DataFrame:
    """Return a stratified sample of normalised lines, each with its ``stratum`` and inverse-probability ``weight``.

    Sampling uses a hash of the seed and the line's values, so a seed selects the same lines regardless of partitioning.
    Duplicates hash identically, so lines that no stratum would sample are filtered out before any shuffle or join.
    """
    uniform_hash = (
        shiftrightunsigned(xxhash64(lit(seed), *LINE_COLUMNS), 64 - _SAMPLE_HASH_BITS)
        / 2**_SAMPLE_HASH_BITS
    )
    lines = (
        standardize_dated_rows(raw_orders)
        .select(*LINE_COLUMNS)
        .where(uniform_hash < max(valid_fraction, faulty_fraction))
        .distinct()
    )
    fraction = when(col("is_faulty"), float(faulty_fraction)).otherwise(
        float(valid_fraction)
    )
    sampled = flag_faults(lines, customers, products).where(uniform_hash < fraction)
    stratum = coalesce("fault_reason", lit("sound"))
    return sampled.select(
        *LINE_COLUMNS,
        stratum.alias("stratum"),
        try_divide(lit(1.0), fraction).alias("weight")
    )
