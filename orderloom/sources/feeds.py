"""The feeds as their source systems send them: four CSV feeds with headers and one JSON array of rates."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    struct,
    to_json,
    when,
)

from orderloom.functions.text import parse_id
from orderloom.session import run_concurrently
from orderloom.sources.files import exists, join_path
from orderloom.sources.landed import parse_rate_files, unreadable_rate_files
from orderloom.sources.tables import RAW_SCHEMAS, RawFeeds, to_ddl_schema

DEFAULT_FILE_NAMES = {
    "customers": "customers.csv",
    "categories": "categories.csv",
    "products": "products.csv",
    "rates": "rates.json",
    "orders": "orders.csv",
}

# Maps raw table column names to source file headers where the two differ.
FILE_HEADERS = {"order_date": "order date", "cust_type": "type", "rate_date": "date"}

# Standard CSV: embedded quotes are escaped by doubling, and whitespace is preserved.
CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Multiline CSV is not splittable, so this limit keeps each file small enough for a single task.
CSV_FILE_ROWS = 1_000_000

# Matches a line whose last field has an unclosed quote.
_QUOTED_TEXT = r'"(?:[^"]++|"")*+'
_UNCLOSED_QUOTE_PATTERN = rf'^(?:(?:{_QUOTED_TEXT}"|(?!"))[^,]*+,)*+{_QUOTED_TEXT}\z'


class FeedError(ValueError):
    """Raised when a feed is missing or does not match the expected format."""


@dataclass(frozen=True)
class FeedFiles:
    """Feed file locations and read options. A CSV feed is one file or a folder of files with the same header.

    ``names`` overrides the default file name per feed. With ``multi_line``, quoted values may contain line breaks,
    and each file is read by a single task. Disable it for feeds delivered as a few very large files: they are then
    split on line boundaries, and a line with an unclosed quote raises an error.
    """

    folder: str
    names: Mapping[str, str] = field(default_factory=dict)
    multi_line: bool = True

    def path(self, feed: str) -> str:
        return join_path(self.folder, self.names.get(feed, DEFAULT_FILE_NAMES[feed]))


def _resolve_feed_path(spark: SparkSession, files: FeedFiles, feed: str) -> str:
    path = files.path(feed)
    if not exists(spark, path):
        raise FeedError(f"The {feed} feed is missing: {path}")
    return path


def _require_one_line_records(spark: SparkSession, path: str) -> None:
    lines = spark.read.text(path)
    if unclosed := lines.where(
        col("value").contains('"') & col("value").rlike(_UNCLOSED_QUOTE_PATTERN)
    ).first():
        raise FeedError(
            f"A line of {path} has an unclosed quote, which needs multi_line: {unclosed.value[:200]}"
        )


def _parse_id_or_fail(header: str) -> Column:
    raw_id = col(header)
    parse_error = raise_error(concat(lit(f"Unreadable {header}: "), raw_id))
    return when(
        raw_id.isNotNull(),
        coalesce(raw_id.try_cast("long"), parse_id(raw_id), parse_error),
    )


def read_csv_feed(spark: SparkSession, files: FeedFiles, feed: str) -> DataFrame:
    """Read a CSV feed with its declared schema. Columns are matched by name, and extra columns are ignored.

    A missing file or column raises immediately, while a malformed record fails the job that reads it.
    """
    path = _resolve_feed_path(spark, files, feed)
    column_types = RAW_SCHEMAS[f"raw_{feed}"]
    headers = {name: FILE_HEADERS.get(name, name) for name in column_types}
    actual_headers = spark.read.options(**CSV_DIALECT).csv(path).columns
    missing_headers = [
        header for header in headers.values() if header not in actual_headers
    ]
    if missing_headers:
        raise FeedError(f"The {feed} feed lacks the columns {missing_headers}: {path}")

    if not files.multi_line:
        _require_one_line_records(spark, path)
    double_columns = {
        headers[name] for name in column_types if column_types[name] == "double"
    }
    schema = to_ddl_schema(
        {
            header: "double" if header in double_columns else "string"
            for header in actual_headers
        }
    )
    reader = spark.read.schema(schema).options(
        **CSV_DIALECT, mode="FAILFAST", enforceSchema=False
    )
    columns = [
        (
            _parse_id_or_fail(header) if column_types[name] == "bigint" else col(header)
        ).alias(name)
        for name, header in headers.items()
    ]
    return reader.csv(path, multiLine=files.multi_line).select(columns)


def read_rate_feed(spark: SparkSession, files: FeedFiles) -> DataFrame:
    """Read the JSON array of rates. ``src_pos`` records the file order, used to resolve conflicting rates."""
    path = _resolve_feed_path(spark, files, "rates")
    file_contents = spark.read.text(path, wholetext=True).toDF("body")
    if file_contents.count() != 1 or not unreadable_rate_files(file_contents).isEmpty():
        raise FeedError(
            f"The rates feed must be one file that holds one JSON array: {path}"
        )
    return parse_rate_files(file_contents)


def read_feeds(spark: SparkSession, files: FeedFiles) -> RawFeeds:
    """Read all five feeds, raising if a feed or a required column is missing."""
    readers = [
        (
            partial(read_rate_feed, spark, files)
            if feed == "rates"
            else partial(read_csv_feed, spark, files, feed)
        )
        for feed in RawFeeds.names()
    ]
    return RawFeeds(*run_concurrently(spark, *readers))


def _write_csv_feed(rows: DataFrame, path: str, compression: str) -> None:
    writer = rows.withColumnsRenamed(FILE_HEADERS).write.options(
        **CSV_DIALECT, maxRecordsPerFile=CSV_FILE_ROWS
    )
    writer.csv(path, compression=compression)


def _write_rate_feed(rates: DataFrame, path: str) -> None:
    """Write the rates as a single-file JSON array. Its size scales with the date range, not the order volume."""
    element = struct(
        col("rate_date").alias(FILE_HEADERS["rate_date"]), "currency", "conversion"
    )
    separator = when(
        col("src_pos") == rates.agg(F.min("src_pos")).scalar(), "  "
    ).otherwise(", ")
    json_line = concat(separator, to_json(element, {"ignoreNullFields": "false"}))
    brackets = rates.sparkSession.sql("VALUES (0, 0L, '['), (2, 0L, ']')")
    lines = rates.select(
        lit(1).alias("part"), "src_pos", json_line.alias("text")
    ).union(brackets)
    lines.repartition(1).sortWithinPartitions("part", "src_pos").select(
        "text"
    ).write.text(path)


def write_feeds(feeds: RawFeeds, files: FeedFiles, compression: str = "none") -> None:
    """Write raw tables as feed files that round-trip losslessly through ``read_feeds``. Fail if a feed exists."""
    write_csv_feed = partial(_write_csv_feed, compression=compression)
    writers = [
        partial(
            _write_rate_feed if feed == "rates" else write_csv_feed,
            df,
            files.path(feed),
        )
        for feed, df in feeds.tables().items()
    ]
    run_concurrently(feeds.orders.sparkSession, *writers)
