"""Revenue by order, time, region, category and currency."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    explode,
    get,
    lag,
    lit,
    min_by,
    month,
    sequence,
    struct,
    try_divide,
    when,
    year,
)

from orderloom.cleaning.faults import ORDER_STATUSES, filter_valid_lines, valid_sales
from orderloom.cleaning.rates import with_effective_rate
from orderloom.functions.dates import month_start
from orderloom.functions.money import as_usd, exact_sum, total_usd
from orderloom.metrics.standard import with_region
from orderloom.operators.joins import asof_join, lookup
from orderloom.operators.layout import KeyLayout
from orderloom.operators.timelines import fill_days
from orderloom.sources.scratch import materialize

# Cube dimensions and the bit each sets in the ``level`` grouping id when it is rolled up.
_CUBE_LEVELS = {"year": 4, "region": 2, "category_group": 1}
_GRAND_TOTAL_LEVEL = sum(_CUBE_LEVELS.values())
# Every subset of the dimensions is a prefix of one of these sort orders.
_CUBE_SORT_ORDERS = (
    ("year", "region", "category_group"),
    ("region", "category_group"),
    ("category_group", "year"),
)


def with_category_group(lines: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Add the category group. A line fans out to one row per matching ``dim_product`` row."""
    return lookup(
        lines, dim_product.select("product_id", "category_group"), "product_id"
    )


def order_totals(fact: DataFrame) -> DataFrame:
    """Aggregate to one row per order id, with line counts and the units and revenue of its valid sales.

    Customer and timestamp come from the order's first line in line-id order, determined without using the line ids.
    """
    product = col("product_id")
    customer = col("customer_id")
    is_sale = col("is_valid_sale")
    line_sort_key = struct(
        "order_ts", product.isNull(), product, customer.isNull(), customer
    )
    return (
        fact.where(col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            min_by(customer, line_sort_key).alias("customer_id"),
            F.min("order_ts").alias("order_ts"),
            count("*").alias("line_count"),
            count_if("is_faulty").alias("faulty_lines"),
            count_if(is_sale).alias("valid_lines"),
            F.sum(when(is_sale, col("quantity")).otherwise(0)).alias("units"),
            total_usd("revenue_usd", is_sale).alias("revenue_usd"),
        )
    )


def _expand_to_cube_levels(cells: DataFrame, *measure_cols: str) -> DataFrame:
    levels = cells.withColumn(
        "level", explode(sequence(lit(0).cast("long"), lit(_GRAND_TOTAL_LEVEL)))
    )
    dims = [
        when(col("level").bitwiseAND(bit) == 0, col(name)).alias(name)
        for name, bit in _CUBE_LEVELS.items()
    ]
    return levels.select("level", *dims, *measure_cols)


def _count_distinct_per_cube_cell(
    sales: DataFrame, id_col: str, name: str
) -> DataFrame:
    """Count distinct ids per cube cell without exploding ids across the eight grouping sets.

    Rows are sorted within each id, and a row is counted at the levels where it is the first in its cell.
    """
    cells = sales.select(*_CUBE_LEVELS, id_col)
    is_first = {}
    for sort_cols in _CUBE_SORT_ORDERS:
        window, level = (
            Window.partitionBy(id_col).orderBy(*sort_cols),
            _GRAND_TOTAL_LEVEL,
        )
        is_new_cell = lag(id_col).over(window).isNull()
        is_first[level] = is_new_cell
        for dimension in sort_cols:
            level -= _CUBE_LEVELS[dimension]
            is_new_cell = is_new_cell | ~lag(dimension).over(window).eqNullSafe(
                col(dimension)
            )
            is_first[level] = is_new_cell
    flags = {
        f"first_at_{level}": is_first[level] & col(id_col).isNotNull()
        for level in sorted(is_first)
    }
    flagged = KeyLayout.of(cells, id_col).gather(cells).withColumns(flags)
    counts = flagged.groupBy(*_CUBE_LEVELS).agg(
        array(*map(count_if, flags)).alias(name)
    )
    return _expand_to_cube_levels(counts, name).withColumn(
        name, get(name, col("level").cast("int"))
    )


def revenue_cube(
    fact: DataFrame, dim_customer: DataFrame, dim_product: DataFrame
) -> DataFrame:
    """Aggregate orders, buyers, units and revenue by year, region and category group, with all subtotals.

    ``level`` is a bitmask of rolled-up dimensions (year 4, region 2, group 1) that distinguishes subtotals from
    real nulls. Orders and buyers are counted exactly at every level. The grand total exists even without sales.
    """
    sales = valid_sales(fact).withColumn("year", year("date_key").cast("long"))
    sales = with_region(with_category_group(sales, dim_product), dim_customer)
    sales = materialize(
        sales.select(
            *_CUBE_LEVELS, "order_id", "customer_id", "quantity", "revenue_usd"
        ),
        "sales",
    )

    sums = sales.groupBy(*_CUBE_LEVELS).agg(
        F.sum("quantity").alias("units"), exact_sum("revenue_usd").alias("revenue")
    )
    partial_aggs = _expand_to_cube_levels(sums, "units", "revenue")
    for partial_agg in (
        _count_distinct_per_cube_cell(sales, "order_id", "order_count"),
        _count_distinct_per_cube_cell(sales, "customer_id", "customer_count"),
        fact.sparkSession.range(
            _GRAND_TOTAL_LEVEL, _GRAND_TOTAL_LEVEL + 1, numPartitions=1
        ).toDF("level"),
    ):
        partial_aggs = partial_aggs.unionByName(partial_agg, allowMissingColumns=True)
    return partial_aggs.groupBy("level", *_CUBE_LEVELS).agg(
        *[
            coalesce(F.sum(name), lit(0)).alias(name)
            for name in ("order_count", "customer_count", "units")
        ],
        as_usd(F.sum("revenue")).alias("revenue_usd"),
    )


def daily_revenue_trend(
    fact: DataFrame, dim_customer: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """Compute gap-filled daily revenue, a seven-day moving average and a year-to-date total per region with sales."""
    sales = with_region(valid_sales(fact), dim_customer)
    daily = sales.groupBy("region", "date_key").agg(
        coalesce(exact_sum("revenue_usd"), lit(0)).alias("revenue")
    )
    rolling_window = (
        Window.partitionBy("region")
        .orderBy("date_key")
        .rowsBetween(-6, Window.currentRow)
    )
    ytd_window = Window.partitionBy("region", year("date_key")).orderBy("date_key")
    return fill_days(daily, "region", "date_key", dim_date).select(
        "region",
        "date_key",
        col("revenue").cast("double").alias("revenue_usd"),
        avg(col("revenue").cast("double")).over(rolling_window).alias("average_7d"),
        F.sum("revenue").over(ytd_window).cast("double").alias("year_to_date"),
    )


def category_growth(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Compute monthly revenue per category group, with month-over-month and year-over-year ratios.

    A ratio is null if the comparison month had no revenue.
    """
    sales = with_category_group(valid_sales(fact), dim_product)
    sales_by_month = sales.groupBy(
        "category_group", month_start("date_key").alias("month")
    )
    window = Window.partitionBy("category_group").orderBy(
        year("month") * 12 + month("month")
    )

    def compute_growth_ratio(months_back: int) -> Column:
        return try_divide(
            "revenue_usd",
            F.max("revenue_usd").over(window.rangeBetween(-months_back, -months_back)),
        )

    monthly = sales_by_month.agg(total_usd("revenue_usd").alias("revenue_usd"))
    return monthly.withColumns(
        {"month_ratio": compute_growth_ratio(1), "year_ratio": compute_growth_ratio(12)}
    )


def status_pivot(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Sum the USD value of valid lines by month and customer type, pivoted by status."""
    lines = lookup(
        filter_valid_lines(fact),
        dim_customer.select("customer_id", "customer_type"),
        "customer_id",
    )
    status = when(col("status").isin(*ORDER_STATUSES), col("status")).otherwise("other")
    return lines.groupBy(month_start("date_key").alias("month"), "customer_type").agg(
        count("*").alias("line_count"),
        *[
            total_usd("revenue_usd", status == name).alias(f"{name}_usd")
            for name in (*ORDER_STATUSES, "other")
        ],
    )


def constant_currency_revenue(
    fact: DataFrame, dim_currency_rate: DataFrame, days_back: int = 365
) -> DataFrame:
    """Restate monthly revenue per currency at the exchange rates from ``days_back`` days earlier.

    Only lines with a historical rate are comparable. The difference between ``comparable_usd`` and ``constant_usd``
    is the FX impact. Lines are pre-aggregated by day and currency, so each historical rate is looked up once per day.
    """
    priced = valid_sales(fact).where(col("revenue_usd").isNotNull())
    daily = priced.groupBy("date_key", "currency").agg(
        count("*").alias("lines"),
        exact_sum("revenue_usd").alias("revenue"),
        F.sum(col("unit_price_local") * col("quantity")).alias("local_value"),
    )
    restated = with_effective_rate(
        daily.withColumn("then", date_sub("date_key", days_back)),
        dim_currency_rate,
        "then",
    )
    is_comparable = col("rate_to_usd").isNotNull()
    return restated.groupBy(month_start("date_key").alias("month"), "currency").agg(
        as_usd(F.sum("revenue")).alias("revenue_usd"),
        F.sum(when(is_comparable, col("lines")).otherwise(0)).alias("comparable_lines"),
        as_usd(F.sum(when(is_comparable, col("revenue")))).alias("comparable_usd"),
        F.sum(
            when(is_comparable, col("local_value") * col("rate_to_usd")).otherwise(0)
        ).alias("constant_usd"),
    )


def revenue_by_region_at_order(
    fact: DataFrame, dim_customer: DataFrame, history: DataFrame
) -> DataFrame:
    """Compute yearly valid revenue by the customer's region as of the order date and their current region.

    The standard metrics attribute all past sales to the current region. Rows where the two regions differ show how
    much revenue is reattributed. ``region_at_order`` is null before the customer's first dated snapshot.
    """
    daily = (
        valid_sales(fact)
        .groupBy("customer_id", "date_key")
        .agg(count("*").alias("lines"), exact_sum("revenue_usd").alias("revenue"))
    )
    versions = history.select(
        "customer_id", "valid_from", col("region").alias("region_at_order")
    )
    return (
        with_region(
            asof_join(daily, versions, "customer_id", "date_key", "valid_from"),
            dim_customer,
        )
        .withColumns(
            {"year": year("date_key").cast("long"), "current_region": col("region")}
        )
        .groupBy("year", "region_at_order", "current_region")
        .agg(
            F.sum("lines").alias("line_count"),
            as_usd(F.sum("revenue")).alias("revenue_usd"),
        )
    )
