"""Output storage for batch jobs: plain Parquet and CSV tables at ``<root>/<layer>/<name>``."""

import hashlib
from datetime import UTC, datetime
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderloom.sources.feeds import CSV_DIALECT, CSV_FILE_ROWS
from orderloom.sources.files import exists, join_path, list_names, read_text, write_text
from orderloom.sources.scratch import PARQUET_CODEC, resolve_output_folder

FileFormat = Literal["parquet", "csv"]

_CSV_OPTIONS = {
    **CSV_DIALECT,
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}
_STATE_FILE = "_STATE"


class IncompleteLayerError(RuntimeError):
    """Raised when a layer is missing, being rewritten, or only partially written."""


class Warehouse:
    """Tables that are fully overwritten on each run. ``root`` defaults to a new shared folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = resolve_output_folder(spark, root)

    def path(self, *parts: str) -> str:
        return join_path(self.root, *parts)

    def new_version(self, layer: str, name: str) -> str:
        """Return a timestamped path for a new version of an immutable artifact. Paths sort chronologically."""
        return self.path(layer, name, f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}")

    def write(
        self, layer: str, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite a Parquet table and read it back."""
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.parquet(
            self.path(layer, name), partitionBy=partition_by, compression=PARQUET_CODEC
        )
        return self.read(layer, name, df.schema)

    def read(
        self, layer: str, name: str, schema: StructType | str | None = None
    ) -> DataFrame:
        return self.spark.read.load(
            self.path(layer, name), format="parquet", schema=schema
        )

    def write_csv(
        self, layer: str, name: str, df: DataFrame, compression: str = "none"
    ) -> DataFrame:
        """Overwrite a CSV table and read it back. Sort order is preserved across the numbered part files."""
        writer = df.write.mode("overwrite").options(
            **_CSV_OPTIONS, maxRecordsPerFile=CSV_FILE_ROWS
        )
        writer.csv(self.path(layer, name), compression=compression)
        return self.read_csv(layer, name, df.schema)

    def read_csv(self, layer: str, name: str, schema: StructType | str) -> DataFrame:
        # With a sentinel nullValue that never occurs, Spark reads unquoted empty fields as null and quoted ones as ''.
        reader = self.spark.read.schema(schema).options(**_CSV_OPTIONS, nullValue="\0")
        return reader.csv(self.path(layer, name), multiLine=True, mode="FAILFAST")

    def generation(self, layer: str, name: str) -> str:
        """Return a fingerprint of the table's current version by hashing its file names, which are unique per write."""
        return hashlib.sha256(
            " ".join(list_names(self.spark, self.path(layer, name))).encode()
        ).hexdigest()[:16]

    def mark_incomplete(self, layer: str) -> None:
        """Mark the layer as incomplete so readers know its tables may be inconsistent."""
        write_text(self.spark, self.path(layer, _STATE_FILE), "incomplete")

    def mark_complete(self, layer: str, file_format: FileFormat = "parquet") -> None:
        write_text(self.spark, self.path(layer, _STATE_FILE), f"complete {file_format}")

    def require_complete(self, layer: str) -> FileFormat:
        """Return the layer's file format, or raise ``IncompleteLayerError`` if it is not marked complete."""
        state_file = self.path(layer, _STATE_FILE)
        text = (
            read_text(self.spark, state_file) if exists(self.spark, state_file) else ""
        )
        state, _, file_format = text.partition(" ")
        if state != "complete":
            raise IncompleteLayerError(
                f"The {layer} layer under {self.root} is not completely written"
            )
        return file_format or "parquet"
