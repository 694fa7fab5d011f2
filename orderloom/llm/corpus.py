"""Shared helpers for document tables: reading, assigning row keys and adding result columns.

A document table has an integer ``doc_id``, a ``text`` and any other columns. Unless an operator says otherwise:

- Every row is a document, even if its ``doc_id`` is null or duplicated. A null ``doc_id`` sorts last.
- Null text is treated as empty, and texts are processed in full regardless of length.
- Other columns pass through, unless a result column with the same name overwrites them.
- Empty input gives empty output.
"""

import ctypes
import string
import sys
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract,
    struct,
    to_json,
    translate,
    xxhash64,
)
from pyspark.sql.types import StructType

from orderloom.llm.arrays import lengths_to_offsets, find_runs
from orderloom.operators.joins import lookup
from orderloom.session import session_defaults
from orderloom.sources.files import join_path
from orderloom.sources.scratch import materialize

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Approximate amount of text a task processes at a time, to bound the size of its arrays.
SLICE_BYTES = 2 * 2**20


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the file or directory ``<name>.parquet`` in ``data_dir``."""
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def total(df: DataFrame, column: Column | str) -> int:
    """Return the sum of an integer column, or 0 if there are no rows."""
    return df.agg(F.sum(column)).first()[0] or 0


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` in the shared scratch directory and clean up its upstream shuffle files."""
    with session_defaults(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize(df, label)


def _with_file_positions(df: DataFrame, name: str) -> DataFrame:
    """Add a struct with each row's source ``file``, sortable in write order, and its ``row`` index in that file."""
    metadata = df.metadataColumn("_metadata")
    # Task IDs and file indices can exceed their zero padding, so file names do not sort correctly as strings.
    task_id, file_index = (
        regexp_extract(metadata["file_name"], pattern, 1).try_cast("long")
        for pattern in (r"^part-(\d+)", r"[-.]c(\d+)\.")
    )
    file_key = struct(
        task_id.alias("task"),
        file_index.alias("piece"),
        metadata["file_path"].alias("path"),
    )
    return df.withColumn(
        name, struct(file_key.alias("file"), metadata["row_index"].alias("row"))
    )


def with_storage_row_number(df: DataFrame, name: str) -> DataFrame:
    """Add a zero-based row number column ``name`` that follows the write order of a Parquet table.

    Spark reads files in size order, so a table's sort order is lost on read. A DataFrame that is not read directly
    from Parquet is materialized first, in its current order. An existing column with that name is overwritten.
    """
    df = df.drop(name)
    try:
        with_positions = _with_file_positions(df, name)
    except AnalysisException:
        with_positions = _with_file_positions(store(df, "ordered"), name)
    temp_names = [f"_{index}" for index in range(len(df.columns))]
    with_positions = with_positions.toDF(*temp_names, "place").select(
        *temp_names, "place.*"
    )

    row_counts = with_positions.groupBy("file").agg((F.max("row") + 1).alias("size"))
    window = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, 0)
    offsets = store(
        row_counts.select(
            "file", (F.sum("size").over(window) - col("size")).alias("offset")
        ),
        "offsets",
    )
    numbered = lookup(with_positions, offsets, "file").select(
        *temp_names, col("offset") + col("row")
    )
    return numbered.toDF(*df.columns, name)


class Corpus:
    """Documents with a 64-bit join ``key`` for attaching separately computed results.

    The key is ``doc_id`` if that is non-null and unique, because ordered IDs are very cheap to shuffle.
    Otherwise it is a hash of the whole row, so duplicate rows share a key.
    """

    def __init__(self, documents: DataFrame):
        id_counts = documents.groupBy("doc_id").count()
        self._has_unique_ids = id_counts.where(
            col("doc_id").isNull() | (col("count") > 1)
        ).isEmpty()
        self._key = "_key"
        while any(name.lower().endswith(self._key) for name in documents.columns):
            self._key += "_"
        key = (
            col("doc_id").cast("long")
            if self._has_unique_ids
            else xxhash64(to_json(struct("*")))
        )
        self._rows = documents.withColumn(self._key, key)

    def _distinct_rows(self) -> DataFrame:
        return (
            self._rows
            if self._has_unique_ids
            else self._rows.dropDuplicates([self._key])
        )

    def select(self, *columns: Column | str, distinct: bool = False) -> DataFrame:
        """Select ``key`` and the given columns, deduplicating by key if ``distinct`` is set."""
        return (self._distinct_rows() if distinct else self._rows).select(
            col(self._key).alias("key"), *columns
        )

    def texts(self, *columns: Column | str, distinct: bool = False) -> DataFrame:
        """Like ``select``, but add ``text`` and sort each partition by key so task retries see the same order."""
        return self.select(
            *columns, text_or_empty().alias("text"), distinct=distinct
        ).sortWithinPartitions("key")

    def attach(self, results: DataFrame) -> DataFrame:
        """Left join the documents to ``results``, which must have at most one row per ``key``."""
        documents = self._rows.drop(*results.drop("key").columns)
        return lookup(
            documents, results.withColumnRenamed("key", self._key), self._key
        ).drop(self._key)

    def fetch(self, keys_df: DataFrame) -> DataFrame:
        """Inner join each row of ``keys_df`` to its document. Columns of ``keys_df`` come first, without ``key``."""
        documents = self._distinct_rows().drop(*keys_df.drop("key").columns)
        return lookup(
            keys_df.withColumnRenamed("key", self._key), documents, self._key, "inner"
        ).drop(self._key)


def _release_memory() -> None:
    """Return freed memory to the OS. Python workers are reused across tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about ``slice_bytes`` bytes or list elements in ``column``."""
    for batch in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        sizes = length_fn(batch[column]).fill_null(0).to_numpy()
        for start, length in zip(
            *find_runs(lengths_to_offsets(sizes)[:-1] // slice_bytes), strict=True
        ):
            yield batch.slice(start, length)
    _release_memory()


def utf8_texts(batch: pa.RecordBatch) -> list[bytes]:
    """Return each row's text as UTF-8 bytes, treating null as empty."""
    return batch["text"].cast(pa.large_binary()).fill_null(b"").to_pylist()


def add_computed_columns(
    documents: DataFrame,
    compute: Callable[[pa.RecordBatch], list[pa.Array]],
    schema: str,
    column: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema``, which ``compute`` derives from ``column`` one batch slice at a time."""
    new_fields = StructType.fromDDL(schema)
    documents = documents.drop(*new_fields.names)
    # Spark cannot pass columns with duplicate or dotted names to Python.
    renamed = documents.toDF(
        *[
            name if name == column else f"_{index}"
            for index, name in enumerate(documents.columns)
        ]
    )

    def append_columns(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, column, slice_bytes):
            yield pa.record_batch(
                [*batch.columns, *compute(batch)],
                [*batch.schema.names, *new_fields.names],
            )

    return renamed.mapInArrow(
        append_columns, StructType([*renamed.schema, *new_fields])
    ).toDF(*documents.columns, *new_fields.names)
