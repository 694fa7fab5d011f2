"""A Parquet table store with atomic multi-table commits for incremental jobs.

Plain Parquet has no transactions, and overwriting a table while reading it loses data. Every write therefore goes
to a new folder, and a versioned commit file lists the folders that make up each table. If a job stops before that
file is written, none of its changes are visible. A store supports one writer at a time. Jobs never delete data,
since readers may still need it; ``expired_folders`` lists what a retention job can remove.
"""

import json
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, row_number
from pyspark.sql.types import StructType

from orderloom.operators.candidates import split_by_bloom_filter
from orderloom.operators.joins import lookup
from orderloom.operators.layout import estimate_partition_count
from orderloom.session import session_defaults
from orderloom.sources.files import join_path, list_names, publish_text, read_text
from orderloom.sources.scratch import PARQUET_CODEC, resolve_output_folder

# An upserted table is compacted into one folder once it reaches this many folders.
COMPACTION_FOLDER_THRESHOLD = 16
# Each revision adds a file to a partition. Compact once the file count exceeds this multiple of the target count.
_GATHER_AT_FILES = 8
# Each task sorts the rows it copies by the partition column. Input splits of this size keep that sort in memory.
_COPY_SETTINGS = {"spark.sql.files.maxPartitionBytes": "32m"}


@dataclass(frozen=True)
class _TableMetadata:
    """Metadata for one table in a commit file. Folders are relative to the table's base path."""

    schema: str
    folders: Sequence[str]
    partition_by: str | None = None
    keys: Sequence[str] = ()

    def folders_of(self, partitions: Collection[date]) -> list[str]:
        partition_names = {
            f"{self.partition_by}={day.isoformat()}" for day in partitions
        }
        return [
            folder
            for folder in self.folders
            if folder.rsplit("/", 1)[-1] in partition_names
        ]


def _commit_file_name(version: int) -> str:
    return f"{version:010d}.json"


def collect_distinct_dates(df: DataFrame, column: str) -> list[date]:
    """Collect a column's sorted distinct dates. The result is bounded by the date range, not the size of ``df``."""
    return sorted(row[0] for row in df.select(column).distinct().collect())


def rebalance_for_write(df: DataFrame, column: str) -> DataFrame:
    """Rebalance by ``column`` so small partitions are written as one file and large ones are split across tasks."""
    return df.hint("rebalance", column)


def _is_fragmented(df: DataFrame, num_partitions: int) -> bool:
    scaled_file_count = len(df.inputFiles()) / _GATHER_AT_FILES
    return (
        scaled_file_count > num_partitions
        and scaled_file_count > estimate_partition_count(df.sparkSession, df.count())
    )


class _Snapshot:
    """Read access to the tables at a given version."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        version: int,
        tables: dict[str, _TableMetadata],
    ):
        self.spark = spark
        self.root = root
        self.version = version
        self._tables = tables

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def partition_column(self, name: str) -> str | None:
        return self._tables[name].partition_by

    def live_folders(self) -> set[str]:
        """Return the data folders referenced by this snapshot."""
        return {
            join_path(self.root, name, folder)
            for name, table in self._tables.items()
            for folder in table.folders
        }

    def read(self, name: str, partitions: Collection[date] | None = None) -> DataFrame:
        """Read a table, optionally limited to ``partitions``. The result is isolated from later writes."""
        if name not in self:
            raise KeyError(
                f"Nothing has been committed to the table {name} under {self.root}"
            )
        table = self._tables[name]
        base_path = join_path(self.root, name)
        folders = table.folders if partitions is None else table.folders_of(partitions)
        reader = self.spark.read.schema(f"{table.schema}, commit string").option(
            "basePath", base_path
        )
        # Cap partition discovery parallelism; by default, Spark starts one listing task per folder.
        parallelism = str(self.spark.sparkContext.defaultParallelism)
        with session_defaults(
            self.spark,
            {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism},
        ):
            df = reader.parquet(*[join_path(base_path, folder) for folder in folders])
        if table.keys and len(folders) > 1:
            dedup_window = Window.partitionBy(*table.keys).orderBy(desc("commit"))
            df = df.withColumn("_age", row_number().over(dedup_window)).where(
                col("_age") == 1
            )
        return df.select(StructType.fromDDL(table.schema).fieldNames())


class Transaction(_Snapshot):
    """A set of writes that become visible atomically on commit. A transaction can read its own uncommitted writes."""

    def create(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        gathered: bool = False,
    ) -> None:
        """Create a table, raising if it already exists. ``partition_by`` must be a non-null date column.

        Here and in the other write methods, set ``gathered`` to skip the shuffle if ``df`` is already clustered
        by the partition column.
        """
        if name in self:
            raise ValueError(f"The table {name} already exists under {self.root}")
        self.overwrite(name, df, partition_by, gathered)

    def overwrite(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        gathered: bool = False,
    ) -> None:
        """Create or replace a table. ``df`` may be derived from the table itself."""
        self._tables[name] = _TableMetadata(
            df.schema.toDDL(),
            self._write(name, df, partition_by, gathered),
            partition_by,
        )

    def append(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        gathered: bool = False,
    ) -> None:
        """Append rows to a table, creating it if it does not exist."""
        table = self._tables.get(name) or _TableMetadata(
            df.schema.toDDL(), [], partition_by
        )
        new_folders = self._write(name, df, table.partition_by, gathered)
        self._tables[name] = replace(table, folders=[*table.folders, *new_folders])

    def overwrite_partitions(
        self,
        name: str,
        df: DataFrame,
        partitions: Collection[date],
        gathered: bool = False,
    ) -> None:
        """Overwrite ``partitions`` with ``df``. Any of them with no rows in ``df`` is dropped."""
        table = self._tables[name]
        old_folders = set(table.folders_of(partitions))
        self._tables[name] = replace(
            table,
            folders=[folder for folder in table.folders if folder not in old_folders],
        )
        self.append(name, df, gathered=gathered)

    def revise(
        self,
        name: str,
        partitions: Collection[date],
        keys: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite ``partitions`` by applying ``transform``.

        ``transform`` may insert rows, but must only update or delete rows that match ``keys``. Rows ruled out by
        the Bloom filter bypass it and are copied without a shuffle, unless the partitions need compaction.
        """
        existing = self.read(name, partitions)
        candidates, unmatched = split_by_bloom_filter(existing, keys)
        df = unmatched.unionByName(
            rebalance_for_write(transform(candidates), self.partition_column(name))
        )
        with session_defaults(self.spark, _COPY_SETTINGS):
            self.overwrite_partitions(
                name,
                df,
                partitions,
                gathered=not _is_fragmented(existing, len(partitions)),
            )

    def merge(
        self, name: str, keys: Sequence[str], remove: DataFrame, insert: DataFrame
    ) -> list[date]:
        """Delete rows whose keys are in ``remove``, append ``insert``, and return the rewritten partitions.

        ``remove`` must include the partition value of each row to delete. Both inputs are read multiple times, so
        they should be materialized.
        """
        column = self.partition_column(name)
        partitions = collect_distinct_dates(
            remove.select(column).union(insert.select(column)), column
        )
        delete_keys = remove.select(*keys)
        self.revise(
            name,
            partitions,
            delete_keys,
            lambda df: lookup(df, delete_keys, keys, "left_anti").unionByName(insert),
        )
        return partitions

    def upsert(self, name: str, keys: Sequence[str], df: DataFrame) -> None:
        """Upsert ``df``, which must be unique on ``keys``, into an unpartitioned table.

        Uses merge-on-read: only changes are written, and readers select the latest row per key. Cost scales with
        the size of the change, apart from occasional compaction. Upsert a table at most once per transaction.
        """
        self.append(name, df)
        self._tables[name] = replace(self._tables[name], keys=list(keys))
        if len(self._tables[name].folders) >= COMPACTION_FOLDER_THRESHOLD:
            self.compact(name)

    def compact(self, name: str) -> None:
        """Compact a table fragmented by small writes into a single folder, or one folder per partition."""
        table = self._tables[name]
        self._tables[name] = replace(
            table, folders=self._write(name, self.read(name), table.partition_by)
        )

    def _write(
        self, name: str, df: DataFrame, partition_by: str | None, gathered: bool = False
    ) -> list[str]:
        folder = f"commit={self.version:010d}-{uuid4().hex[:8]}"
        path = join_path(self.root, name, folder)
        if partition_by is None:
            df.write.parquet(path, compression=PARQUET_CODEC)
            return [folder]
        df = df if gathered else rebalance_for_write(df, partition_by)
        df.write.parquet(path, partitionBy=partition_by, compression=PARQUET_CODEC)
        return [
            f"{folder}/{child}"
            for child in list_names(self.spark, path)
            if child.startswith(f"{partition_by}=")
        ]


class TableStore(_Snapshot):
    """The tables under ``root``, as of the latest commit found on opening or made through this instance.

    ``root`` defaults to a new shared folder. Pass ``version`` to read an earlier commit (time travel).
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, version: int | None = None
    ):
        root = resolve_output_folder(spark, root)
        commits = [
            name
            for name in list_names(spark, join_path(root, "_commits"))
            if name.endswith(".json")
        ]
        manifest = {"version": 0, "last_batch": -1, "tables": {}}
        if commits:
            name = commits[-1] if version is None else _commit_file_name(version)
            manifest = json.loads(read_text(spark, join_path(root, "_commits", name)))
        tables = {
            name: _TableMetadata(**table) for name, table in manifest["tables"].items()
        }
        super().__init__(spark, root, manifest["version"], tables)
        self.last_batch: int = manifest["last_batch"]

    @contextmanager
    def transaction(self, batch_id: int | None = None) -> Iterator[Transaction]:
        """Commit the block's writes atomically if it exits without error. Streaming jobs record their ``batch_id``."""
        version = self.version + 1
        tables = dict(self._tables)
        yield Transaction(self.spark, self.root, version, tables)
        last_batch = self.last_batch if batch_id is None else batch_id
        table_metadata = {name: asdict(table) for name, table in tables.items()}
        manifest = {
            "version": version,
            "last_batch": last_batch,
            "tables": table_metadata,
        }
        publish_text(
            self.spark,
            join_path(self.root, "_commits", _commit_file_name(version)),
            json.dumps(manifest),
        )
        self.version, self.last_batch, self._tables = version, last_batch, tables

    def expired_folders(self, keep_versions: int = 2) -> set[str]:
        """Return the data folders not used by the last ``keep_versions`` commits or by an open transaction."""
        retained = range(
            max(self.version - max(keep_versions, 1), 0) + 1, self.version + 1
        )
        live = {
            folder
            for version in retained
            for folder in TableStore(self.spark, self.root, version).live_folders()
        }
        live_parents = {folder.rpartition("/")[0] for folder in live}
        expired = set()
        for table_path in (join_path(self.root, name) for name in self._tables):
            for name in list_names(self.spark, table_path):
                if (folder := join_path(table_path, name)) in live_parents:
                    expired |= {
                        join_path(folder, child)
                        for child in list_names(self.spark, folder)
                        if "=" in child
                    }
                elif name < f"commit={self.version + 1:010d}":
                    expired.add(folder)
        return expired - live
