"""Clean exchange rates and convert prices to USD."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, min_by

from orderloom.functions.dates import parse_rate_day
from orderloom.functions.money import round_amount
from orderloom.functions.text import upper_trimmed
from orderloom.operators.joins import asof_join

RATE_KEY = ("rate_date", "currency")
RATE_COLUMNS = (*RATE_KEY, "rate_to_usd")


def parse_dated_quotes(raw_rates: DataFrame) -> DataFrame:
    """Parse ``rate_date``, normalise ``currency`` and drop quotes without a valid date."""
    quotes = raw_rates.withColumns(
        {
            "rate_date": parse_rate_day("rate_date"),
            "currency": upper_trimmed("currency"),
        }
    )
    return quotes.where(col("rate_date").isNotNull())


def filter_undated_quotes(raw_rates: DataFrame) -> DataFrame:
    """Return the raw rows rejected for a missing or unparseable date."""
    return raw_rates.where(parse_rate_day("rate_date").isNull())


def clean_rates(raw_rates: DataFrame) -> DataFrame:
    """Keep the first rate in file order for each date and currency, even if it is null. Gaps are not filled."""
    return (
        parse_dated_quotes(raw_rates)
        .groupBy(*RATE_KEY)
        .agg(min_by("conversion", "src_pos").alias("rate_to_usd"))
    )


def with_effective_rate(
    df: DataFrame, rates: DataFrame, date_col: str = "order_date"
) -> DataFrame:
    """Add ``rate_date`` and ``rate_to_usd`` from the latest quote for each row's currency on or before ``date_col``."""
    return asof_join(df, rates.select(*RATE_COLUMNS), "currency", date_col, "rate_date")


def with_usd_amounts(lines: DataFrame, price_col: str = "price") -> DataFrame:
    """Compute ``unit_price_usd`` and ``revenue_usd`` from each line's ``price_col``, rate and quantity."""
    priced = lines.withColumn(
        "unit_price_usd", round_amount(col(price_col) * col("rate_to_usd"))
    )
    return priced.withColumn(
        "revenue_usd", round_amount(col("unit_price_usd") * col("quantity"))
    )


def convert_to_usd(lines: DataFrame, rates: DataFrame) -> DataFrame:
    """Convert line prices to USD at the rate effective on the order date, overwriting any previous conversion.

    The unit price is rounded before it is multiplied by the quantity. USD is converted like any other currency.
    """
    return with_usd_amounts(
        with_effective_rate(lines.drop("rate_to_usd"), rates).drop("rate_date")
    )
