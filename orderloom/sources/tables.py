"""Raw table schemas and their batch and streaming Parquet readers."""

from dataclasses import dataclass, fields
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from orderloom.sources.files import exists, join_path

_ORDER_FIELDS = {
    "order_id": "string",
    "cust_id": "bigint",
    "order_date": "string",
    "prod_id": "bigint",
    "quantity": "double",
    "status": "string",
}
_CUSTOMER_FIELDS = {
    "cust_id": "bigint",
    "created_at": "string",
    "country": "string",
    "region": "string",
    "cust_type": "string",
    "zip": "string",
    "active": "string",
}
_LANDED_FILE_FIELDS = {
    "file_id": "bigint",
    "file_name": "string",
    "landed_at": "timestamp_ntz",
    "body": "string",
}

RAW_SCHEMAS = {
    "raw_orders": _ORDER_FIELDS,
    "raw_customers": _CUSTOMER_FIELDS,
    "raw_products": {
        "prod_id": "bigint",
        "cat_id": "bigint",
        "prod_name": "string",
        "price": "double",
        "currency": "string",
    },
    "raw_categories": {"cat_id": "bigint", "child": "string", "parent": "string"},
    "raw_rates": {
        "src_pos": "bigint",
        "rate_date": "string",
        "currency": "string",
        "conversion": "double",
    },
    "order_deliveries": {
        "delivery_id": "bigint",
        "delivered_at": "timestamp_ntz",
        "changed_at": "timestamp_ntz",
        **_ORDER_FIELDS,
    },
    "customer_deliveries": {
        "delivery_id": "bigint",
        "delivered_at": "timestamp_ntz",
        **_CUSTOMER_FIELDS,
    },
    "order_files": _LANDED_FILE_FIELDS,
    "rate_files": _LANDED_FILE_FIELDS,
}

_BATCH_BYTES_PER_CORE = 256 * 2**20


@dataclass(frozen=True)
class TableSet:
    """Base class for a group of related tables, with one DataFrame per field."""

    @classmethod
    def names(cls) -> list[str]:
        return [field.name for field in fields(cls)]

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in self.names()}


@dataclass(frozen=True)
class RawFeeds(TableSet):
    """The five raw source feeds, with the schemas defined in ``RAW_SCHEMAS``."""

    customers: DataFrame
    categories: DataFrame
    products: DataFrame
    rates: DataFrame
    orders: DataFrame


def to_ddl_schema(column_types: dict[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(
        f"`{name.replace('`', '``')}` {data_type}"
        for name, data_type in column_types.items()
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or folder ``<name>.parquet`` in ``data_dir``."""
    return spark.read.schema(to_ddl_schema(RAW_SCHEMAS[name])).parquet(
        join_path(data_dir, f"{name}.parquet")
    )


class _LazyRawTables(RawFeeds):
    """Raw feeds that are loaded lazily on first access."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._open = cache(partial(read_table, spark, data_dir))

    def __getattr__(self, feed: str) -> DataFrame:
        if feed not in self.names():
            raise AttributeError(feed)
        return self._open(f"raw_{feed}")


def read_raw_tables(spark: SparkSession, data_dir: str) -> RawFeeds:
    """Lazily read the five feeds from Parquet. Only the tables that a job accesses need to exist."""
    return _LazyRawTables(spark, data_dir)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream the file or folder ``<name>.parquet`` in ``data_dir``, reading up to ``batch_bytes`` per micro-batch."""
    file_name = f"{name}.parquet"
    if not exists(spark, join_path(data_dir, file_name)):
        raise FileNotFoundError(join_path(data_dir, file_name))
    batch_bytes = (
        batch_bytes or _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    # The default maxFileAge skips files over a week older than the latest one, which would drop late-arriving files.
    reader = spark.readStream.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge="36500d"
    )
    # Use a glob pattern because the file source requires a literal path to be an existing folder.
    return reader.schema(to_ddl_schema(RAW_SCHEMAS[name])).parquet(
        join_path(data_dir, "{" + file_name + "}")
    )
