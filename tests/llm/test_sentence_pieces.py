"""Tests for n-best segmentation against exhaustive enumeration, and for lossless round trips."""

import os
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

from orderloom.llm.corpus import read_corpus_table
from orderloom.llm.queries import piece_encodings
from orderloom.llm.sentence_pieces import PieceCodec, nth_best
from tests.llm.support import documents, edge_case_documents, with_conflicting_columns
from tests.support import bag, rows


@pytest.fixture(scope="module")
def model():
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )


@pytest.fixture(scope="module")
def codec():
    return PieceCodec()


def enumerate_segmentations(model, text):
    if not text:
        return [()]
    prefixes = [
        ((model.piece_to_id(text[:size]),), size) for size in range(1, len(text) + 1)
    ]
    if prefixes[0][0] == (model.unk_id(),):
        prefixes[0] = (
            tuple(model.piece_to_id(f"<0x{byte:02X}>") for byte in text[0].encode()),
            1,
        )
    return [
        ids + rest
        for ids, size in prefixes
        if ids != (model.unk_id(),)
        for rest in enumerate_segmentations(model, text[size:])
    ]


def test_n_best_segmentations_match_brute_force(spark, model, codec):
    texts = [
        "a",
        "\n",
        "the cat sat",
        "aaaaaaa",
        "on on on on",
        "é🦩 x\ty",
        "a   b ",
        "a b c d e f g h i",
        "unrelated",
    ]
    encoded_df = codec.encode(documents(spark, list(enumerate(texts))), n_best=6)
    for text, best_score, alt_scores, *paths in rows(
        encoded_df, "text", "score", "alternatives.score", *map(nth_best, range(6))
    ):
        escaped_text = f" {text}".replace(" ", "▁")
        scores = {
            ids: codec.log_probabilities[list(ids)].sum()
            for ids in enumerate_segmentations(model, escaped_text)
        }
        paths = [tuple(ids) for ids in paths if ids is not None]
        assert len(set(paths)) == min(6, len(scores))
        assert [best_score, *alt_scores] == pytest.approx(
            sorted(scores.values(), reverse=True)[:6]
        )
        assert [best_score, *alt_scores] == pytest.approx(
            [scores[ids] for ids in paths]
        )


def test_edge_case_texts_round_trip_with_best_and_alternative_segmentations(
    spark, codec
):
    records = [*edge_case_documents(), (9, "  <s> <0x41> ▁▁ ")]
    encoded_df = codec.encode(
        with_conflicting_columns(documents(spark, records), "piece_ids", "score"),
        n_best=2,
    )
    for ids_expr in ("piece_ids", "coalesce(second, piece_ids)"):
        selected_df = encoded_df.withColumn("second", nth_best(1)).selectExpr(
            "doc_id", "round_trip", f"{ids_expr} AS piece_ids"
        )
        decoded = bag(codec.decode(selected_df), "doc_id", "round_trip", "text")
        assert decoded == Counter(
            (doc_id, True, text or "") for doc_id, text in records
        )


def test_sentencepiece_library_decodes_ids_to_original_text(spark, small_dir, model):
    encoded_rows = (
        piece_encodings(spark, small_dir)
        .join(read_corpus_table(spark, small_dir), "doc_id")
        .collect()
    )
    assert encoded_rows and all(
        row.round_trip and model.decode(row.piece_ids) == row.text
        for row in encoded_rows
    )


def test_decode_handles_null_control_and_invalid_ids(spark, model, codec):
    id_lists = [
        None,
        [],
        [1, *model.encode("hi"), None, -1, 10**6, 2],
        [model.piece_to_id("<0xC3>")],
    ]
    decoded_df = codec.decode(
        spark.createDataFrame(
            [(ids,) for ids in id_lists], "piece_ids array<int>"
        ).coalesce(1)
    )
    assert rows(decoded_df, "text") == [(None,), ("",), ("hi",), ("�",)]


@pytest.mark.parametrize("records", [[], [(1, None), (2, "")]])
def test_encode_handles_empty_and_null_input(spark, codec, records):
    encoded_df = codec.encode(documents(spark, records))
    assert rows(encoded_df, "piece_ids", "score", "alternatives") == [
        ([], 0.0, [])
    ] * len(records)


def test_large_batch_is_encoded_in_bounded_chunks(spark):
    class MemoryLimitedCodec(PieceCodec):
        def _encode(self, texts, n_best):
            if sum(map(len, texts)) > 600_000:
                raise MemoryError
            return super()._encode(texts, n_best)

    encoded_df = MemoryLimitedCodec().encode(
        spark.range(300, numPartitions=1).selectExpr("repeat('the cat ', 1000) AS text")
    )
    assert bag(encoded_df, "round_trip") == {(True,): 300}
