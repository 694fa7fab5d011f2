"""Entry points that run the daily pipeline and its tasks from the raw Parquet tables in ``data_dir``.

Each function first prepares its task's inputs and writes all outputs under ``out_dir``.
"""

from contextlib import suppress
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.cleaning.layer import store_clean_layer
from orderloom.functions.dates import month_start
from orderloom.functions.money import total_usd
from orderloom.metrics.standard import faulty_transactions
from orderloom.rules import DEFAULT_RULES, BusinessRules
from orderloom.sources.feeds import FeedFiles, read_feeds, write_feeds
from orderloom.sources.scratch import resolve_output_folder, create_working_folder
from orderloom.sources.tables import read_raw_tables, read_table
from orderloom.sources.warehouse import Warehouse

SALES_BY_WEEKDAY = """
SELECT d.year, d.day_name, f.currency,
       sum(f.line_count) AS line_count,
       sum(if(r.rate_date IS NULL, 0, f.line_count)) AS same_day_rate_lines,
       sum(f.units) AS units,
       CAST(coalesce(sum(f.revenue), 0) AS DOUBLE) AS revenue_usd
FROM (
    SELECT date_key, currency, count(*) AS line_count, sum(quantity) AS units,
           sum(CAST(revenue_usd AS DECIMAL(28, 4))) AS revenue
    FROM fact_order_line
    WHERE is_valid_sale
    GROUP BY date_key, currency
) f
JOIN dim_date d ON d.date_key = f.date_key
LEFT JOIN dim_currency_rate r ON r.rate_date = f.date_key AND r.currency = f.currency
GROUP BY d.year, d.day_name, f.currency
"""

# Recognise revenue on shipment and report on the Savoury category group.
SHIPMENT_RULES = BusinessRules(
    sale_statuses=("shipped",), id_width=8, category_group="Savoury", top_k=5
)


class _SimulatedFailure(Exception):
    """Failure injected to test restart recovery."""


def _export_feeds(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> FeedFiles:
    """Write uncompressed feed files to ``folder``, or by default gzipped files to a job-private working folder."""
    files = FeedFiles(folder or create_working_folder(spark, "feeds"))
    write_feeds(read_raw_tables(spark, data_dir), files, "none" if folder else "gzip")
    return files
