"""Test word statistics against a brute-force reference, and compression bands on synthetic low-quality text."""

import base64
import random
import string
from collections import Counter

import pytest

from orderloom.llm.compression_quality import (
    CompressionBands,
    fit_bands,
    evaluate_quality,
)
from orderloom.llm.corpus import read_corpus_table
from orderloom.llm.queries import quality_verdicts
from tests.llm.support import (
    documents,
    generate_prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import bag, rows

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 2 * len(repeated) > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        base_failed,
    )


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_counts_match_brute_force(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    records = rows(read_corpus_table(spark, data_dir), "doc_id", "text")
    expected = Counter((doc_id, *reference_counts(text)) for doc_id, text in records)
    assert bag(quality_verdicts(spark, data_dir), "doc_id", *COUNT_COLUMNS) == expected


def test_base_rule_threshold_boundaries(spark):
    def make_text(n_unique, n_repeated):
        return " ".join([*(f"w{i}" for i in range(n_unique)), *["again"] * n_repeated])

    result = evaluate_quality(
        documents(
            spark,
            list(
                enumerate(
                    [
                        make_text(49, 0),
                        make_text(50, 0),
                        make_text(25, 25),
                        make_text(25, 26),
                    ]
                )
            ),
        )
    )
    assert dict(rows(result, "doc_id", "base_failed")) == {
        0: True,
        1: False,
        2: False,
        3: True,
    }


def test_bands_reject_junk_that_passes_base_rules(spark):
    def make_noise(size):
        return base64.encodebytes(random.Random(size).randbytes(size)).decode()

    def make_boilerplate(count):
        return " ".join(
            f"download-the-free-trial-version-number-{i}" for i in range(count)
        )

    cases = {
        None: generate_prose(1, 3000),
        "repetitive": make_boilerplate(300),
        "incompressible": make_noise(6000),
        "repetitive chunks": f"{generate_prose(2, 3000)} {make_boilerplate(250)}",
        "incompressible chunks": f"{generate_prose(3, 3000)} {make_noise(9000)}",
    }
    result = evaluate_quality(
        documents(spark, list(enumerate(cases.values())))
    ).orderBy("doc_id")
    assert rows(result, "base_failed", "band_violation", "kept") == [
        (False, case, case is None) for case in cases
    ]


def test_band_limits_decrease_with_length():
    lower, upper = CompressionBands(limits=((100, 0.5, 1.0), (10_000, 0.3, 0.6))).band(
        [0, 100, 1000, 10**6]
    )
    assert list(lower) == pytest.approx([0.5, 0.5, 0.4, 0.3]) and list(
        upper
    ) == pytest.approx([1, 1, 0.8, 0.6])


def test_bands_keep_high_quality_documents(spark, medium_dir):
    high_quality = read_corpus_table(spark, medium_dir, "labels").where("quality = 1")
    counts = bag(
        quality_verdicts(spark, medium_dir)
        .join(high_quality, "doc_id")
        .where("NOT base_failed"),
        "kept",
    )
    assert counts[True,] > 200 and counts[False,] == 0


def test_bands_reject_most_low_quality_documents_that_pass_base_rules(
    spark, medium_dir
):
    low_quality = read_corpus_table(spark, medium_dir, "labels").where("quality = 0")
    counts = bag(
        quality_verdicts(spark, medium_dir)
        .join(low_quality, "doc_id")
        .where("NOT base_failed"),
        "kept",
    )
    assert counts[False,] > counts[True,]


def test_fitted_bands_reject_junk_within_default_limits(spark):
    def make_suffixed_text(seed, n_words):
        return " ".join(f"{word}###" for word in generate_prose(seed, n_words).split())

    # Mix synthetic junk into synthetic clean texts.
    rng = random.Random(1)
    junk = {
        "repetitive": make_suffixed_text("all", 400),
        "incompressible": " ".join(
            "".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(500)
        ),
    }
    texts = [
        *junk.values(),
        f"{generate_prose('start', 6000)} {make_suffixed_text('end', 3000)}",
    ]
    docs = documents(
        spark,
        list(
            enumerate(
                [*texts, *(generate_prose(seed, 300 + 3 * seed) for seed in range(300))]
            )
        ),
    )
    assert bag(evaluate_quality(docs, CompressionBands()), "kept") == {(True,): 303}
    rejected = evaluate_quality(docs).where("NOT kept").orderBy("doc_id")
    assert rows(rejected, "doc_id", "band_violation") == list(
        enumerate([*junk, "repetitive chunks"])
    )


def test_fitted_bands_are_robust_to_near_duplicates_and_partitioning(spark):
    clean_texts = [generate_prose(seed, 500 + seed) for seed in range(100)]
    # Near duplicates of one synthetic junk text far outnumber the clean texts.
    junk = " ".join(f"{word}###" for word in generate_prose("junk", 380).split())
    docs = documents(
        spark, list(enumerate([*clean_texts, *(f"{junk} {i}" for i in range(500))]))
    )
    bands = fit_bands(docs)
    assert bands == fit_bands(docs.repartition(7))
    assert sorted(rows(evaluate_quality(docs, bands).where("kept"), "doc_id")) == [
        (i,) for i in range(100)
    ]


def test_handles_conflicting_columns_and_empty_input(spark):
    result = evaluate_quality(
        with_conflicting_columns(documents(spark, [(1, None)]), "kept", "N_WORDS")
    )
    assert rows(result, "kept", "n_words", "compression_ratio", "key") == [
        (False, 0, None, "extra")
    ]
    assert evaluate_quality(documents(spark, [])).count() == 0
