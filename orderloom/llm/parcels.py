"""Batched shuffles that pack values into array columns instead of using one Spark row per value.

The sharded operators shuffle about one value per word of the corpus. As individual rows, these would be several times
larger than the text. Instead, a task packs its values for a shard into one message row, and ``reduce_messages`` groups
these rows by shard and salt.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, coalesce, col, explode, lit, sequence
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from orderloom.llm.arrays import (
    hash_to_bucket,
    lengths_to_offsets,
    find_runs,
    stable_argsort,
)
from orderloom.llm.corpus import slice_batches, store, total
from orderloom.operators.joins import lookup
from orderloom.session import session_defaults

_INTEGER_TYPES = {
    "bytes": np.int8,
    "shorts": np.int16,
    "ints": np.int32,
    "longs": np.int64,
}
_MAX_VALUES = {
    name: np.iinfo(data_type).max for name, data_type in _INTEGER_TYPES.items()
}
# An array is serialized as its NumPy dtype, its width (matrices only) and its values in the narrowest Spark type.
_ARRAY_TYPE = pa.struct(
    {"type": pa.string(), "width": pa.int32()}
    | {
        name: pa.list_(pa.from_numpy_dtype(data_type))
        for name, data_type in _INTEGER_TYPES.items()
    }
)
_HEADER_FIELDS = {
    "shard": pa.int64(),
    "salt": pa.int64(),
    "kind": pa.string(),
    "load": pa.int64(),
}
_MESSAGE_ARROW_SCHEMA = pa.schema(_HEADER_FIELDS | {"arrays": pa.list_(_ARRAY_TYPE)})
MESSAGE_SCHEMA = from_arrow_schema(_MESSAGE_ARROW_SCHEMA)

_MIN_SHARDS = 64
# Keep row groups small: Spark reads thousands of their rows at once, and one message can hold an entire shard.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": str(4 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "4",
}


class ShardMessage(NamedTuple):
    """A payload of integer arrays and byte matrices for a ``shard``, or for the replica identified by ``salt``.

    ``load`` is the amount of work the payload represents, by default its length.
    """

    shard: int
    kind: str
    load: int
    arrays: Sequence[np.ndarray] = ()
    salt: int = 0


MessagesByKind = dict[str, list[ShardMessage]]


def concat_payloads(messages: Iterable[ShardMessage]) -> list[np.ndarray]:
    """Concatenate each payload column across one or more messages of the same kind."""
    return [
        np.concatenate(parts)
        for parts in zip(*[message.arrays for message in messages], strict=True)
    ]


def _narrowest_int_type(array: np.ndarray) -> str:
    """Return the name of the narrowest integer field that fits the array's values.

    Spark has no unsigned types, so unsigned values may wrap around when stored.
    """
    magnitude = min(
        max(int(array.max(initial=0)), ~int(array.min(initial=0))),
        2 ** (8 * array.itemsize - 1) - 1,
    )
    return next(
        name for name, max_value in _MAX_VALUES.items() if magnitude <= max_value
    )


def _serialize_messages(messages: Iterable[ShardMessage]) -> pa.Table:
    messages = list(messages)
    arrays = [array for message in messages for array in message.arrays]
    int_types = [_narrowest_int_type(array) for array in arrays]
    fields = [
        pa.array([array.dtype.str for array in arrays], pa.string()),
        pa.array(
            [array.shape[1] if array.ndim == 2 else None for array in arrays],
            pa.int32(),
        ),
    ]
    for name, data_type in _INTEGER_TYPES.items():
        flattened = [
            array.ravel()
            for array, int_type in zip(arrays, int_types, strict=True)
            if int_type == name
        ]
        sizes = [
            array.size if int_type == name else 0
            for array, int_type in zip(arrays, int_types, strict=True)
        ]
        values = np.concatenate(
            [np.zeros(0, data_type), *flattened], dtype=data_type, casting="unsafe"
        )
        fields.append(pa.ListArray.from_arrays(lengths_to_offsets(sizes), values))
    offsets = lengths_to_offsets([len(message.arrays) for message in messages])
    payloads = pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, fields=list(_ARRAY_TYPE))
    )
    headers = {
        name: [getattr(message, name) for message in messages]
        for name in _HEADER_FIELDS
    }
    return pa.table(headers | {"arrays": payloads}, _MESSAGE_ARROW_SCHEMA)


def _deserialize_messages(batch: pa.RecordBatch) -> Iterator[ShardMessage]:
    payloads = batch["arrays"].flatten()
    dtypes = payloads.field("type").to_pylist()
    widths = payloads.field("width").to_pylist()
    arrays = [np.zeros(0, data_type) for data_type in dtypes]
    for name in _INTEGER_TYPES:
        lists = payloads.field(name)
        values = lists.flatten().to_numpy()
        sizes = lists.value_lengths().to_numpy()
        offsets = lengths_to_offsets(sizes).tolist()
        for i in np.flatnonzero(sizes).tolist():
            arrays[i] = values[offsets[i] : offsets[i + 1]].astype(
                dtypes[i], copy=False
            )
    arrays = [
        array.reshape(-1, width) if width else array
        for array, width in zip(arrays, widths, strict=True)
    ]
    offsets = lengths_to_offsets(batch["arrays"].value_lengths().to_numpy()).tolist()
    for row, header in enumerate(batch.select(list(_HEADER_FIELDS)).to_pylist()):
        yield ShardMessage(**header, arrays=arrays[offsets[row] : offsets[row + 1]])


def reduce_messages(
    messages: DataFrame,
    reducer: Callable[[int, MessagesByKind], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Group messages by shard and salt, and call ``reducer`` with each group's shard ID and messages keyed by kind."""

    def reduce_group(group: pa.Table) -> pa.Table:
        messages_by_kind = defaultdict(list)
        for batch in group.to_batches():
            for message in _deserialize_messages(batch):
                messages_by_kind[message.kind].append(message)
        return reducer(group["shard"][0].as_py(), messages_by_kind)

    return messages.groupBy("shard", "salt").applyInArrow(reduce_group, schema)


def transform_messages(
    messages: DataFrame,
    reducer: Callable[[int, MessagesByKind], Iterable[ShardMessage]],
) -> DataFrame:
    """Apply ``reduce_messages`` with a reducer that emits new messages."""
    return reduce_messages(
        messages,
        lambda shard, by_kind: _serialize_messages(reducer(shard, by_kind)),
        MESSAGE_SCHEMA,
    )


def map_to_messages(
    texts: DataFrame, mapper: Callable[[pa.RecordBatch], Iterable[ShardMessage]]
) -> DataFrame:
    """Apply ``mapper`` to each batch slice of ``texts`` and return the emitted messages.

    Each partition of ``texts`` must be sorted so that task retries produce the same slices.
    """

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield from _serialize_messages(mapper(batch)).to_batches()

    return texts.mapInArrow(map_partition, MESSAGE_SCHEMA)


def store_messages(messages: DataFrame, label: str) -> DataFrame:
    """Materialize messages with ``store``, using row groups small enough to be read whole."""
    with session_defaults(messages.sparkSession, _SMALL_ROW_GROUP_OPTIONS):
        return store(messages, label)


@dataclass(frozen=True)
class Shards:
    """A hash partitioner that routes messages to ``count`` shards."""

    count: int

    @classmethod
    def holding(cls, total_size: int, shard_size: int) -> "Shards":
        """Create enough shards to hold ``total_size``, with a minimum count to keep a small cluster busy."""
        return cls(max(math.ceil(total_size / shard_size), _MIN_SHARDS))

    def of(self, values: np.ndarray) -> np.ndarray:
        """Return the shard ID of each value."""
        return hash_to_bucket(values, self.count)

    def address(
        self, kind: str, shard_ids: np.ndarray, *columns: np.ndarray
    ) -> Iterator[ShardMessage]:
        """Partition ``columns`` by ``shard_ids`` into one message per shard, preserving row order."""
        order = stable_argsort(shard_ids)
        for start, length in zip(*find_runs(shard_ids[order]), strict=True):
            rows = order[start : start + length]
            yield ShardMessage(
                int(shard_ids[rows[0]]),
                kind,
                len(rows),
                [column[rows] for column in columns],
            )


class ShardReplicas(NamedTuple):
    """Routing for read-only shards, where hot shards (``busy``) have several replicas (``copies``) keyed by salt."""

    shards: Shards
    busy: pd.Index
    copies: np.ndarray

    def address(
        self, kind: str, shard_ids: np.ndarray, keys: np.ndarray, *columns: np.ndarray
    ) -> Iterator[ShardMessage]:
        """Yield request messages, salted by document ``keys`` to spread them across each hot shard's replicas."""
        hot_indices = self.busy.get_indexer(shard_ids)
        salted_ids = shard_ids.astype(np.int64)
        hot_rows = np.flatnonzero(hot_indices >= 0)
        salted_ids[hot_rows] += self.shards.count * hash_to_bucket(
            keys[hot_rows], self.copies[hot_indices[hot_rows]]
        )
        for message in self.shards.address(kind, salted_ids, keys, *columns):
            salt, shard = divmod(message.shard, self.shards.count)
            yield message._replace(shard=shard, salt=salt)


def replicate_hot_shards(
    messages: DataFrame, loads: DataFrame, shards: Shards
) -> tuple[DataFrame, ShardReplicas]:
    """Replicate the ``messages`` of hot shards so that no replica handles more than twice the mean shard load.

    ``loads`` must have one row per shard.
    """
    capacity = max(2 * total(loads, "load") / shards.count, 1)
    hot_shards = (
        loads.select("shard", ceil(col("load") / capacity).alias("copies"))
        .where(col("copies") > 1)
        .toArrow()
    )
    if len(hot_shards):
        replica_counts = store(
            messages.sparkSession.createDataFrame(hot_shards), "lanes"
        )
        salts = sequence(lit(0), coalesce("copies", lit(1)) - 1)
        messages = (
            lookup(messages, replica_counts, "shard")
            .withColumn("salt", explode(salts))
            .select(MESSAGE_SCHEMA.names)
        )
    return messages, ShardReplicas(
        shards,
        pd.Index(hot_shards["shard"].to_numpy()),
        hot_shards["copies"].to_numpy(),
    )
