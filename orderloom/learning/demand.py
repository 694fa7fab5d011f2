"""Top-down forecasting of daily units per category group.

Individual groups are too noisy to model separately, so the total is forecast first and then allocated to groups.
Each forecast is the product of the recent daily level, a seasonal factor from the same weeks last year, a
day-of-week factor and the group's recent share.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    lit,
    sequence,
    try_divide,
    when,
)

from orderloom.cleaning.faults import valid_sales
from orderloom.operators.joins import lookup
from orderloom.reports.revenue import with_category_group
from orderloom.sources.scratch import materialize

_LEVEL_DAYS = 28
# Exactly 52 weeks, so year-over-year comparisons align on the same weekday.
_YEAR_DAYS = 364
_SHARE_HALF_LIFE_DAYS = 120


def _forecast_total_units(history: DataFrame, horizon_days: int) -> Column:
    """Forecast total units on ``date_key`` from a single row of aggregates over the history's ``age`` in days."""
    age_days = col("age")

    def sum_units(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("units"))), lit(0.0))

    (
        history_days,
        recent_units,
        last_year_level,
        last_year_horizon_level,
        *weekday_units,
    ) = history.agg(
        coalesce(F.max(age_days), lit(1)),
        sum_units(age_days <= _LEVEL_DAYS),
        sum_units(age_days.between(_YEAR_DAYS + 1, _YEAR_DAYS + _LEVEL_DAYS))
        / _LEVEL_DAYS,
        sum_units(age_days.between(_YEAR_DAYS - horizon_days + 1, _YEAR_DAYS))
        / min(horizon_days, _YEAR_DAYS),
        *[
            sum_units((age_days <= _YEAR_DAYS) & (F.weekday("date_key") == weekday))
            for weekday in range(7)
        ],
    ).first()

    level = recent_units / min(history_days, _LEVEL_DAYS)
    if (
        history_days >= _YEAR_DAYS + _LEVEL_DAYS
        and last_year_level
        and last_year_horizon_level
    ):
        # One year is a single noisy observation of seasonality, so damp the factor by taking its square root.
        level *= (last_year_horizon_level / last_year_level) ** 0.5
    if history_days < _LEVEL_DAYS or not sum(weekday_units):
        return lit(level)
    return lit([level * 7 * units / sum(weekday_units) for units in weekday_units])[
        F.weekday("date_key")
    ]


def forecast_category_demand(
    fact: DataFrame, dim_product: DataFrame, start: date, horizon_days: int = 28
) -> DataFrame:
    """Return daily ``forecast_units`` and ``actual_units`` from ``start`` for each category group with prior sales.

    The forecast uses only sales before ``start``.
    """
    sales = with_category_group(valid_sales(fact), dim_product)
    daily_units = materialize(
        sales.groupBy("category_group", "date_key").agg(
            F.sum("quantity").alias("units")
        ),
        "demand",
    )
    history = daily_units.withColumn("age", datediff(lit(start), "date_key")).where(
        col("age") > 0
    )

    decayed_units = F.sum(col("units") * F.pow(0.5, col("age") / _SHARE_HALF_LIFE_DAYS))
    group_weights = history.groupBy("category_group").agg(decayed_units.alias("weight"))
    share = coalesce(
        try_divide("weight", history.agg(decayed_units).scalar()), lit(0.0)
    )
    forecast_dates = sequence(lit(start), date_add(lit(start), horizon_days - 1))
    forecast_grid = group_weights.withColumn("date_key", explode(forecast_dates))
    return lookup(
        forecast_grid, daily_units, ["category_group", "date_key"], null_safe=True
    ).select(
        "category_group",
        "date_key",
        coalesce("units", lit(0.0)).alias("actual_units"),
        (share * _forecast_total_units(history, horizon_days)).alias("forecast_units"),
    )
