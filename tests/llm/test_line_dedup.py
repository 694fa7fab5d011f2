"""Tests for the minimal perfect hash and the line deduplication built on it."""

from collections import Counter

import numpy as np
import pytest

from orderloom.llm.corpus import read_corpus_table
from orderloom.llm.definitions import COMMON_LINE_REMOVAL
from orderloom.llm.line_dedup import LineIndex, drop_common_lines
from orderloom.llm.parcels import replicate_hot_shards
from orderloom.llm.perfect_hash import PerfectHash
from orderloom.llm.queries import common_line_removal
from tests.llm.support import run_reference_sql, documents, with_conflicting_columns
from tests.support import assert_same_table, bag, rows


@pytest.mark.parametrize("size", [0, 1, 2, 65, 50_000])
def test_hash_is_minimal_perfect_and_compact(size):
    keys = np.arange(size, dtype=np.uint64) << np.uint64(40)
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(size))
    assert 64 * len(perfect_hash.bits) <= 3.5 * size + 256


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_common_line_removal_matches_reference_sql(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    expected = run_reference_sql(
        COMMON_LINE_REMOVAL, read_corpus_table(spark, data_dir)
    )
    assert_same_table(common_line_removal(spark, data_dir).toArrow(), expected)


def test_line_keys_count_once_per_row_and_ignore_ascii_case_and_surrounding_whitespace(
    spark,
):
    records = [
        (1, " Menu\r\nÉ\n\ntwice\ntwice"),
        (2, "MENU\né\n\ntwice"),
        (None, "menu"),
        (3, None),
        (4, "É\n"),
    ]
    records += [(5, "copy\n")] * 3
    cleaned_df = drop_common_lines(
        with_conflicting_columns(
            documents(spark, records), "n_lines", "dropped_lines", "line"
        ),
        3,
    )
    assert bag(
        cleaned_df.selectExpr(
            "doc_id", "text", "n_lines", "string(dropped_lines)", "line"
        )
    ) == Counter(
        [
            (1, "É\n\ntwice\ntwice", 5, "[0]", "extra"),
            (2, "é\n\ntwice", 4, "[0]", "extra"),
        ]
        + [(None, "", 1, "[0]", "extra")]
        + [(3, None, 1, "[]", "extra"), (4, "É\n", 2, "[]", "extra")]
        + [(5, "", 2, "[0]", "extra")] * 3
    )


def test_index_from_another_corpus_does_not_match_unknown_lines(spark):
    index = LineIndex.build(
        documents(spark, [(1, "\n".join(f"known {i}" for i in range(5000)))])
    )
    unknown = "\n".join(f"unknown {i}" for i in range(50_000))
    assert rows(
        drop_common_lines(documents(spark, [(1, f"known 7\n{unknown}")]), 1, index),
        "text",
    ) == [(unknown,)]


def test_hot_line_lookups_use_replicated_shards(spark, many_partitions):
    docs_df = documents(spark, [(i, f"hot\nline {i}") for i in range(2000)])
    index = LineIndex.build(docs_df)
    assert (
        replicate_hot_shards(index.arrays, index.arrays, index.shards)[1].copies.max()
        > 10
    )
    assert bag(drop_common_lines(docs_df, index=index), "text") == Counter(
        (f"line {i}",) for i in range(2000)
    )


@pytest.mark.parametrize("records", [[], [(1, None), (2, " \n")]])
def test_empty_or_blank_input_is_unchanged(spark, records):
    assert bag(
        drop_common_lines(documents(spark, records)), "doc_id", "text"
    ) == Counter(records)
