"""Test source targets against an iterative redistribution reference, and training order against the schedules."""

from collections import Counter, defaultdict

import pytest

from orderloom.llm.corpus import read_corpus_table
from orderloom.llm.curriculum import Curriculum, build_tiered_schedules
from orderloom.llm.queries import source_mix
from tests.llm.support import with_conflicting_columns, split_words
from tests.support import bag, make_df, rows

SOURCE_DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"


def make_schedules(spark, **weights):
    return spark.createDataFrame(
        list(weights.items()), "source string, weights array<double>"
    )


def redistribute_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: rank % 3 + 1 for rank, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        words_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * words_per_weight > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * words_per_weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def assert_meets_targets(docs):
    sizes = defaultdict(list)
    sampled_words = Counter()
    for source, text in rows(docs, "source", "text"):
        sizes[source].append(len(split_words(text)))
    targets = redistribute_targets(
        {source: sum(doc_sizes) for source, doc_sizes in sizes.items()}
    )
    plan = Curriculum(docs, build_tiered_schedules(docs)).plan().collect()
    assert Counter(row.doc_id for row in plan) == Counter(
        doc_id for (doc_id,) in rows(docs, "doc_id")
    )
    for row in plan:
        assert (row.source_size, row.target) == (
            sum(sizes[row.source]),
            pytest.approx(targets[row.source]),
        )
        assert row.taken <= 3 * row.size
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - targets[source]) <= max(sizes[source]) / 2 + 1e-6
        for source in sizes
    )


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_source_totals_are_within_half_a_document_of_targets(
    request, spark, many_partitions, tables
):
    assert_meets_targets(read_corpus_table(spark, request.getfixturevalue(tables)))


def test_redistributes_excess_iteratively_and_splits_skewed_duplicate_group(
    spark, many_partitions
):
    counts = {"A": 900, "B": 5, "a": 110, "é": 40, None: 300}
    records = [
        (7, "w w", source) for source, count in counts.items() for _ in range(count)
    ] + [(8, None, "wordless")]
    assert_meets_targets(make_df(spark, SOURCE_DOCUMENT_SCHEMA, records))


def test_training_order_follows_schedules(spark, many_partitions):
    records = [
        (doc_id, "w " * 10, ["early", "late", "unplanned"][doc_id % 3])
        for doc_id in range(600)
    ]
    docs = with_conflicting_columns(
        make_df(spark, SOURCE_DOCUMENT_SCHEMA, records), "position", "target"
    )
    schedules = make_schedules(spark, early=[2.0, 1.0, 0.0], late=[0.0, 1.0, 2.0])
    mix = rows(
        Curriculum(docs, schedules, budget=4 / 3).documents(),
        "source",
        "position",
        "target",
    )
    assert len(mix) == 800 and mix[0][2] == "extra"
    late_counts = [
        sum(source == "late" for source, *_ in mix[start : start + 200])
        for start in range(0, 800, 200)
    ]
    assert late_counts == pytest.approx([25, 75, 125, 175], abs=1)
    assert [position for _, position, _ in mix] == pytest.approx(
        [10 * step + 5 for step in range(800)], abs=10
    )


def test_source_mix_is_deterministic_across_partitionings(spark, small_dir, settings):
    expected = bag(source_mix(spark, small_dir))
    settings(
        {
            "spark.sql.shuffle.partitions": "13",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert bag(source_mix(spark, small_dir)) == expected


def test_handles_empty_input_and_rejects_invalid_schedules(spark):
    empty_docs = make_df(spark, SOURCE_DOCUMENT_SCHEMA, [])
    curriculum = Curriculum(empty_docs, build_tiered_schedules(empty_docs))
    assert curriculum.plan().count() == curriculum.documents().count() == 0
    for weights in ([1.0], [1.0, -1.0], [1.0, None], [1.0, 1.0, 1.0]):
        with pytest.raises(ValueError):
            Curriculum(empty_docs, make_schedules(spark, a=[1.0, 1.0], b=weights))
