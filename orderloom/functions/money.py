"""Rounding and aggregation of USD amounts.

Line amounts are doubles rounded to four decimal places. Sums use decimal arithmetic, so totals do not depend on
partitioning or row order.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, rint, when

from orderloom.functions import ColumnOrName, as_column

_SCALED_AMOUNT_TYPE = "decimal(32,0)"


def round_amount(amount: Column) -> Column:
    """Round to four decimal places in double precision, using half-even rounding.

    ``round`` and ``bround`` use a double's decimal representation and occasionally give a different last digit.
    """
    return rint(amount * 10_000.0) / 10_000.0


def exact_sum(amount: ColumnOrName) -> Column:
    """Sum doubles with four decimal places as an exact decimal, or null if there are none. Re-aggregate with ``sum``."""
    scaled = rint(as_column(amount) * 10_000.0)
    # Casting via long is several times faster and covers every amount below 900 trillion.
    scaled_decimal = coalesce(
        scaled.try_cast("long").cast(_SCALED_AMOUNT_TYPE),
        scaled.cast(_SCALED_AMOUNT_TYPE),
    )
    return F.sum(scaled_decimal) * lit(Decimal("0.0001"))


def as_usd(exact_total: ColumnOrName) -> Column:
    """Cast an exact total to an unrounded double, replacing null with 0."""
    return coalesce(as_column(exact_total).cast("double"), lit(0.0))


def total_usd(amount: ColumnOrName, condition: Column | None = None) -> Column:
    """Return the unrounded sum of the four-decimal doubles that satisfy ``condition``, or 0 if there are none."""
    return as_usd(
        exact_sum(amount if condition is None else when(condition, as_column(amount)))
    )


def round_to_cents(exact_total: ColumnOrName) -> Column:
    """Round an exact total to two decimal places (half away from zero) and cast it to double."""
    return F.round(exact_total, 2).cast("double")
