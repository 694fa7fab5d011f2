"""Tests for the run-length index and substring deduplication against brute-force references."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from orderloom.llm.corpus import read_corpus_table
from orderloom.llm.queries import repeated_passage_removal
from orderloom.llm.run_length_index import RunLengthIndex
from orderloom.llm.substring_dedup import remove_repeated_passages
from tests.llm.support import (
    documents,
    edge_case_documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import bag, rows


def build_index(strings):
    width = max(map(len, strings))
    matrix = np.array(
        [list(string.ljust(width, b"\0")) for string in strings], np.uint8
    )
    return RunLengthIndex(matrix, np.array([len(string) for string in strings]))


def reference_removal(records, width):
    """Yield (doc_id, original byte count, removed span count, retained bytes) for each document."""
    docs = [
        (doc_id, 2**63 if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in records
    ]
    min_rank_by_window = {}
    for _, rank, data in sorted(docs, key=lambda doc: doc[1]):
        for start in range(len(data) - width + 1):
            min_rank_by_window.setdefault(data[start : start + width], rank)
    for doc_id, rank, data in docs:
        is_removed = np.zeros(len(data) + 1, bool)
        for start in range(len(data) - width + 1):
            if min_rank_by_window[data[start : start + width]] < rank:
                is_removed[start : start + width] = True
        kept_bytes = np.frombuffer(data, np.uint8)[~is_removed[:-1]].tobytes()
        yield doc_id, len(data), int(
            (is_removed[:-1] & ~is_removed[1:]).sum()
        ), kept_bytes


@pytest.mark.parametrize("seed", range(6))
def test_matching_statistics_return_longest_match_among_smaller_suffixes(seed):
    rng = random.Random(seed)
    strings = [
        bytes(rng.choices(b"\0a\xff"[: seed % 3 + 1], k=rng.randint(1, 24)))
        for _ in range(12)
    ]
    index = build_index(strings)
    suffixes = {
        start + i: string[i:]
        for start, string in zip(index.starts, strings)
        for i in range(len(string))
    }
    statistics = [
        statistic for step in index.matching_statistics() for statistic in zip(*step)
    ]
    assert sorted(position for position, _, _ in statistics) == sorted(suffixes)
    for position, source, length in statistics:
        suffix = suffixes[position]
        smaller_suffixes = [
            other
            for other_pos, other in suffixes.items()
            if (other, other_pos) < (suffix, position)
        ]
        assert length == max(
            (len(os.path.commonprefix([suffix, other])) for other in smaller_suffixes),
            default=0,
        )
        assert length == 0 or (
            source != position and suffixes[source][:length] == suffix[:length]
        )


def test_duplicate_strings_do_not_increase_run_count():
    string = generate_prose(1, 12).encode()
    assert len(build_index([string] * 200).run_rows) == len(
        build_index([string]).run_rows
    )


def test_repeated_passage_removal_matches_brute_force(spark, small_dir):
    reference = reference_removal(
        rows(read_corpus_table(spark, small_dir), "doc_id", "text"), 50
    )
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            n_spans,
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, n_spans, kept_bytes in reference
    ]
    assert bag(repeated_passage_removal(spark, small_dir)) == Counter(expected)


@pytest.mark.parametrize(("width", "crowd"), [(50, 4096), (21, 3)])
def test_edge_case_and_highly_repetitive_rows_match_brute_force(
    spark, many_partitions, width, crowd
):
    rng = random.Random(width)
    passage = generate_prose("passage", 40)
    records = edge_case_documents() + [
        (9, "x" * width),
        (10, "x" * (width - 1)),
        (11, "xx"),
    ]
    records += [(13, "x" * width), (14, "x" * (width - 1)), (15, "x" * 70_001)]
    records += [(12, generate_prose("long", 30_000)[60_000:])]
    records += [
        (20, f"é{passage}é"),
        (21, f"-{passage}è"),
        (22, passage[:30]),
        (23, passage[30:60]),
    ]
    records += [
        (100 + i, "".join(rng.choices(["ab" * 9, "a", "\0" * 20, "é"], k=40)))
        for i in range(60)
    ]
    docs_df = with_conflicting_columns(
        documents(spark, records), "n_bytes", "removed_spans", "shared"
    )
    result = remove_repeated_passages(docs_df, width, crowd=crowd).collect()
    actual = Counter(
        (row.doc_id, row.n_bytes, len(row.removed_spans), bytes(row.kept_bytes))
        for row in result
    )
    assert actual == Counter(reference_removal(records, width))
    texts = {row.doc_id: (row.text, row.shared) for row in result}
    assert (texts[1], texts[21]) == ((None, "extra"), ("-\ufffd", "extra"))


@pytest.mark.parametrize("records", [[], [(1, None), (2, "short")]])
def test_input_shorter_than_window_is_unchanged(spark, records):
    assert bag(
        remove_repeated_passages(documents(spark, records)), "doc_id", "text"
    ) == Counter(records)
