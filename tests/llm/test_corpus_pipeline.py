"""Test each pipeline stage's output on a synthetic corpus with injected defects and edge-case rows."""

from collections import Counter

import pytest

from corpus_pipeline import STAGES, run
from orderloom.llm.corpus import store
from orderloom.llm.curriculum import Curriculum, build_tiered_schedules
from tests.llm.support import (
    edge_case_documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import make_df, rows

CORPUS_SCHEMA = "doc_id bigint, text string, source string, n_chars bigint"
CONFLICTING_COLUMNS = "kept", "dropped_lines", "component_id", "position"


def make_corpus(spark, records):
    sources = ["books", "web", None]
    corpus_rows = [
        (doc_id, text, sources[(doc_id or 0) % 3], text and len(text) or None)
        for doc_id, text in records
    ]
    return with_conflicting_columns(
        make_df(spark, CORPUS_SCHEMA, corpus_rows), *CONFLICTING_COLUMNS
    )


def test_each_stage_processes_previous_stage_output(spark):
    clean_texts = {doc_id: generate_prose(doc_id, 80) for doc_id in range(30)}
    records = [
        (doc_id, f"Accept all cookies\n{text}") for doc_id, text in clean_texts.items()
    ]
    records += [(40, "too short"), (41, "spam " * 200), (42, None)]
    records += [(43, f"{clean_texts[3]} plus"), (None, clean_texts[4]), records[5]]
    docs, results = make_corpus(spark, records), {}
    for name, stage in STAGES:
        assert docs.columns == make_corpus(spark, []).columns
        results[name] = docs = store(stage(spark, docs, "unused"), name)

    assert Counter(rows(results["quality_rules"], "doc_id")) == Counter(
        (doc_id,) for doc_id in [*clean_texts, 43, None, 5]
    )
    deduplicated = rows(results["line_dedup"], "text", "n_chars")
    assert all(
        "cookies" not in text and len(text) == n_chars for text, n_chars in deduplicated
    )
    assert sorted(rows(results["near_duplicates"], "doc_id", "text")) == list(
        clean_texts.items()
    )
    assert Counter(rows(results["source_mix"], "source")) == {
        ("books",): 5,
        ("web",): 10,
        (None,): 15,
    }
    assert (
        rows(docs, "round_trip", *CONFLICTING_COLUMNS) == [(True, *["extra"] * 4)] * 30
    )


def test_training_order_is_preserved_across_multiple_files(
    spark, settings, many_partitions
):
    docs = store(
        make_corpus(spark, [(i, generate_prose(i, 60 + i)) for i in range(90)]),
        "documents",
    )
    expected = rows(
        Curriculum(docs, build_tiered_schedules(docs)).documents(), "doc_id"
    )
    settings({"spark.sql.files.maxRecordsPerFile": "5"})
    mix = store(
        dict(STAGES)["source_mix"](
            spark, docs.selectExpr("*", "1 _metadata", "2 training_order"), ""
        ),
        "mix",
    )
    assert len(mix.inputFiles()) > 8 and rows(mix, "doc_id") != expected

    encoded = store(dict(STAGES)["sentence_pieces"](spark, mix, "unused"), "encoded")
    assert sorted(rows(encoded, "training_order", "doc_id")) == [
        (i, *row) for i, row in enumerate(expected)
    ]


@pytest.mark.parametrize(
    ("name", "n_rows"),
    [
        ("quality_rules", 8),
        ("line_dedup", 14),
        ("near_duplicates", 11),
        ("sentence_pieces", 14),
    ],
)
def test_stage_handles_edge_case_rows(spark, name, n_rows):
    assert (
        len(
            dict(STAGES)[name](
                spark, make_corpus(spark, edge_case_documents()), "unused"
            ).collect()
        )
        == n_rows
    )


def test_source_mix_handles_edge_cases_and_drops_blank_documents(spark):
    texts = rows(
        dict(STAGES)["source_mix"](
            spark, make_corpus(spark, edge_case_documents()), "unused"
        ),
        "text",
    )
    assert texts and all(text.strip() for (text,) in texts)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    make_corpus(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert rows(run(spark, str(tmp_path)), "doc_id", "piece_ids") == []
