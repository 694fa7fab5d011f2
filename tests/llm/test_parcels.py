"""Tests that shard messages shuffle and store arrays losslessly."""

import numpy as np
import pyarrow as pa
import pytest

from orderloom.llm.arrays import stable_argsort
from orderloom.llm.parcels import (
    ShardMessage,
    Shards,
    reduce_messages,
    concat_payloads,
    map_to_messages,
    store_messages,
)
from tests.support import rows


@pytest.mark.parametrize(
    "data_type", [np.int64, np.uint64, np.int32, np.uint32, np.uint8]
)
def test_array_round_trip_preserves_values_and_dtype(spark, data_type):
    limits = np.iinfo(data_type)
    values = np.random.default_rng(1).integers(
        limits.min, limits.max, 500, data_type, endpoint=True
    )
    extremes = np.array([limits.min, limits.max], data_type)
    arrays = [
        values,
        np.sort(values),
        values[:0],
        values * 0,
        extremes,
        values > 9,
        values.view(np.uint8)[None],
    ]
    arrays += [
        np.array([boundary]).astype(data_type)
        for bits in (7, 15, 31)
        for boundary in (2**bits, ~(2**bits))
    ]

    def compare_arrays(_, messages):
        pairs = zip(arrays, concat_payloads(messages["arrays"]), strict=True)
        return pa.table(
            {
                "same": [
                    actual.dtype == expected.dtype and np.array_equal(actual, expected)
                    for expected, actual in pairs
                ]
            }
        )

    messages_df = map_to_messages(
        spark.sql("SELECT '' AS text"),
        lambda _: [ShardMessage(0, "arrays", 0, arrays), ShardMessage(0, "empty", 0)],
    )
    assert rows(
        reduce_messages(
            store_messages(messages_df, "arrays"), compare_arrays, "same boolean"
        )
    ) == [(True,)] * len(arrays)


def test_payload_is_readable_from_spark_sql(spark):
    messages_df = map_to_messages(
        spark.sql("SELECT '' AS text"),
        lambda _: [ShardMessage(3, "numbers", 2, [np.array([2**40, -1])])],
    )
    assert rows(messages_df.selectExpr("shard", "salt", "arrays[0].longs")) == [
        (3, 0, [2**40, -1])
    ]


def test_sharding_preserves_row_order():
    values = np.arange(20)[::-1]
    messages = list(Shards(3).address("numbers", values % 3, values))
    assert [(message.shard, message.load) for message in messages] == [
        (0, 7),
        (1, 7),
        (2, 6),
    ]
    assert list(concat_payloads(messages[2:])[0]) == [17, 14, 11, 8, 5, 2]


def test_routing_to_many_shards_uses_one_shuffle_and_preserves_order(spark):
    shards = Shards(300)

    def map_batch(batch):
        return shards.address(
            "numbers", batch["id"].to_numpy() % 300, batch["id"].to_numpy()
        )

    def reduce_shard(shard, messages):
        return pa.table(
            {"shard": [shard], "numbers": concat_payloads(messages["numbers"])}
        )

    messages_df = map_to_messages(
        spark.range(3000, numPartitions=5).selectExpr("id", "'' AS text"), map_batch
    )
    reduced_df = reduce_messages(
        messages_df, reduce_shard, "shard long, numbers array<long>"
    )
    assert (
        reduced_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )
    ids_by_shard = dict(rows(reduced_df))
    sorted_by_mapper = {
        shard: sorted(ids, key=lambda row_id: row_id // 600)
        for shard, ids in ids_by_shard.items()
    }
    assert sorted_by_mapper == {
        shard: list(range(shard, 3000, 300)) for shard in range(300)
    }


@pytest.mark.parametrize("step", [1, 2**60])
def test_stable_argsort_preserves_order_of_ties(step):
    assert list(stable_argsort(np.array([2, 0, 2, 1, 0]) * step)) == [1, 4, 3, 0, 2]
