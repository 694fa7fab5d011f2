"""Test that the digest index deduplicates documents by text, within and across batches."""

from collections import Counter

import pytest

from orderloom.llm.corpus import read_corpus_table
from orderloom.llm.definitions import EXACT_DUPLICATES
from orderloom.llm.exact_dedup import DigestIndex
from orderloom.llm.queries import exact_duplicates
from tests.llm.support import run_reference_sql, documents, with_conflicting_columns
from tests.support import assert_same_table, bag, get_final_plan

RESULT_COLUMNS = "doc_id", "keep_id", "group_size", "kept"


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_exact_duplicates_match_reference_sql(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    expected = run_reference_sql(EXACT_DUPLICATES, read_corpus_table(spark, data_dir))
    assert_same_table(exact_duplicates(spark, data_dir).toArrow(), expected)


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark, tmp_path):
    records = [(1, "ab"), (3, "a b"), (2, "a\tb"), (None, "ab\n"), (4, "a\u00a0b")]
    records += [(5, None), (6, " "), (7, "c"), (7, "c")]
    result = DigestIndex(spark, tmp_path, 4).add(documents(spark, records), "first")
    assert bag(result, *RESULT_COLUMNS) == Counter(
        [
            (1, 2, 4, False),
            (3, 2, 4, False),
            (2, 2, 4, True),
            (None, 2, 4, False),
            (4, 4, 1, True),
        ]
        + [(5, 6, 2, False), (6, 6, 2, True), (7, 7, 2, True), (7, 7, 2, False)]
    )


def test_reopened_index_rejects_known_texts_and_replay_is_idempotent(spark, tmp_path):
    DigestIndex(spark, tmp_path, 4).add(
        documents(spark, [(10, "old"), (11, "other")]), "monday"
    )
    for table in spark.catalog.listTables(pattern="digest_index_*"):
        spark.sql(f"DROP TABLE {table.name}")

    index = DigestIndex(spark, tmp_path)
    batch = documents(spark, [(1, "o l d"), (2, "new"), (3, "new")])
    for _ in range(2):
        assert bag(index.add(batch, "tuesday"), *RESULT_COLUMNS) == Counter(
            [(1, 10, 1, False), (2, 2, 2, True), (3, 2, 2, False)]
        )
        assert bag(index.entries(), "keep_id", "batch_id") == Counter(
            [(10, "monday"), (11, "monday"), (2, "tuesday")]
        )
    assert index.buckets == 4


def test_anti_join_uses_sort_merge_without_shuffling_index(spark, tmp_path):
    index = DigestIndex(spark, tmp_path, 8)
    index.add(
        documents(spark, [(doc_id, f"text {doc_id}") for doc_id in range(40)]), "first"
    )
    plan = get_final_plan(
        index.unseen(
            spark.range(50).selectExpr("unhex(sha2(concat('text', id), 256)) AS digest")
        )
    )
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_deduplication_preserves_columns_and_handles_empty_batch(spark, tmp_path):
    index = DigestIndex(spark, tmp_path / "it's here", 2)
    assert index.add(documents(spark, []), "empty").count() == 0
    batch = with_conflicting_columns(
        documents(spark, [(1, "a"), (1, "a"), (2, "a"), (None, None)]), "digest", "kept"
    )
    deduplicated = index.deduplicate(batch, "full")
    assert deduplicated.columns == batch.columns
    assert bag(deduplicated, "doc_id", "text") == Counter([(1, "a"), (None, None)])
    assert bag(deduplicated, "kept", "_key") == {("extra", "extra"): 2}
