"""Test DivideSkip and near-duplicate grouping against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from orderloom.llm.corpus import read_corpus_table
from orderloom.llm.divide_skip import InvertedIndex, merge_skip
from orderloom.llm.jaccard_join import drop_near_duplicates, group_near_duplicates
from orderloom.llm.queries import near_duplicate_groups
from tests.llm.support import (
    documents,
    ascii_lower,
    edge_case_documents,
    generate_prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import bag, rows

GROUP_COLUMNS = "doc_id", "n_shingles", "component_id"


def reference_groups(records, width=5, percent=80):
    tokenized = [split_words(ascii_lower(text)) for _, text in records]
    shingle_starts = [
        range(max(len(words) - width + 1, bool(words))) for words in tokenized
    ]
    shingle_sets = [
        {tuple(words[i : i + width]) for i in starts}
        for words, starts in zip(tokenized, shingle_starts, strict=True)
    ]
    groups = [{row} for row in range(len(records))]
    for (left, left_set), (right, right_set) in combinations(
        enumerate(shingle_sets), 2
    ):
        overlap = len(left_set & right_set)
        if overlap and 100 * overlap >= percent * (
            len(left_set) + len(right_set) - overlap
        ):
            for row in (merged := groups[left] | groups[right]):
                groups[row] = merged
    ids = [doc_id for doc_id, _ in records]
    component_ids = [
        min((ids[row] for row in group if ids[row] is not None), default=None)
        for group in groups
    ]
    return Counter(zip(ids, map(len, shingle_sets), component_ids, strict=True))


@pytest.mark.parametrize("seed", range(20))
def test_merge_skip_finds_values_meeting_threshold(seed):
    rng = random.Random(seed)
    posting_lists = [
        sorted(rng.sample(range(30), rng.randint(0, 20))) for _ in range(8)
    ]
    weights = [rng.randint(1, 4) for _ in posting_lists]
    threshold = rng.randint(1, 14)
    totals = [
        (
            value,
            sum(
                weight
                for postings, weight in zip(posting_lists, weights)
                if value in postings
            ),
        )
        for value in range(30)
    ]
    assert list(merge_skip(posting_lists, weights, threshold)) == [
        entry for entry in totals if entry[1] >= threshold
    ]


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_similarity_search_matches_brute_force(percent):
    rng = np.random.default_rng(percent)
    membership = rng.random((400, 25)) < 0.85
    weights = rng.integers(1, 6, 25)
    sizes = membership @ weights + rng.integers(0, 3, 400)
    list_ids = np.nonzero(membership)[1]
    index = InvertedIndex(sizes, membership.sum(axis=1), list_ids, weights[list_ids])
    for query in range(40):
        overlaps = (membership & membership[query]) @ weights
        candidate_mask = rng.random(400) < 0.9
        expected = np.flatnonzero(
            candidate_mask
            & (100 * overlaps >= percent * (sizes + sizes[query] - overlaps))
        )
        assert list(index.similar(query, percent, candidate_mask)) == list(expected)


def test_near_duplicate_groups_match_brute_force(spark, small_dir):
    expected = reference_groups(
        rows(read_corpus_table(spark, small_dir), "doc_id", "text")
    )
    assert bag(near_duplicate_groups(spark, small_dir)) == expected


def test_small_tiles_match_brute_force_on_edge_cases_chains_and_skew(
    spark, many_partitions
):
    rng = random.Random(1)
    base_words = generate_prose("family", 120).split()
    chain_words = generate_prose("chain", 200).split()
    records = edge_case_documents() + [
        (9, "ONE"),
        (10, "a b"),
        (11, "A\n\nb "),
        (12, "É"),
        (13, "é"),
    ]
    # A Jaccard similarity of 8/10 shingles is exactly at the threshold, and 10/13 is below it.
    records += [
        (14 + i, " ".join(f"w{j}" for j in range(size)))
        for i, size in enumerate([12, 14, 17])
    ]
    records += [
        (99 - step, " ".join(chain_words[6 * step : 6 * step + 70]))
        for step in range(20)
    ]
    for i in range(150):
        edits = dict.fromkeys(
            rng.sample(range(120), rng.randint(1, 4)), f"edit{i % 40}"
        )
        records.append(
            (
                1000 - i,
                " ".join(
                    edits.get(position, word)
                    for position, word in enumerate(base_words)
                ),
            )
        )
    docs = with_conflicting_columns(
        documents(spark, records), "component_id", "group", "first"
    )
    assert bag(
        group_near_duplicates(docs, tile_load=4000), *GROUP_COLUMNS
    ) == reference_groups(records)


def test_keeps_one_document_per_group(spark):
    text = generate_prose(1, 100)
    docs = with_conflicting_columns(
        documents(
            spark, [(None, text), (5, text), *[(3, f"{text} more")] * 2, (8, None)]
        )
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns and bag(deduplicated, "doc_id") == {
        (3,): 1,
        (8,): 1,
    }


def test_empty_input_returns_no_groups(spark):
    assert rows(group_near_duplicates(documents(spark, [])), *GROUP_COLUMNS) == []
