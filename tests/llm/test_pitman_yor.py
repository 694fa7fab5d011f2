"""Tests for the sampler against the Chinese restaurant process, and for scores against brute force and held-out texts."""

import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from orderloom.llm.corpus import read_corpus_table
from orderloom.llm.pitman_yor import PitmanYorModel
from orderloom.llm.queries import language_model_scores
from orderloom.llm.restaurants import Prior, log_stirling_numbers
from tests.llm.support import (
    documents,
    ascii_lower,
    edge_case_documents,
    with_conflicting_columns,
    split_words,
)
from tests.support import rows

FAST_MODEL = PitmanYorModel(burn_in=1, samples=2)


def reference_base_scores(records, is_training):
    """Yield (doc_id, token count, known token count, training token count, unigram score) for each document."""
    tokenized = [
        (doc_id, [*split_words(ascii_lower(text)), None]) for doc_id, text in records
    ]
    counts = Counter(
        token for doc_id, tokens in tokenized if is_training(doc_id) for token in tokens
    )
    train_tokens = counts.total()
    for doc_id, tokens in tokenized:
        score = sum(
            math.log10((counts[token] + 0.1) / (train_tokens + 0.1 * (len(counts) + 1)))
            for token in tokens
        )
        yield doc_id, len(tokens), sum(
            token in counts for token in tokens
        ), train_tokens, score


class ReferenceRestaurant:
    """Reference Chinese restaurant process that tracks every table size and seats one customer at a time."""

    def __init__(self, prior, parent, chance):
        self.prior = prior
        self.parent = parent
        self.chance = chance
        self.tables = defaultdict(list)

    def weights(self, word):
        n_tables = sum(map(len, self.tables.values()))
        parent_prob = (
            self.parent
            if isinstance(self.parent, float)
            else self.parent.probability(word)
        )
        new_table_weight = (
            self.prior.strength + self.prior.discount * n_tables
        ) * parent_prob
        return [size - self.prior.discount for size in self.tables[word]] + [
            new_table_weight
        ]

    def probability(self, word):
        return sum(self.weights(word)) / (
            self.prior.strength + sum(map(sum, self.tables.values()))
        )

    def move(self, word, delta):
        """Add (1) or remove (-1) a customer, propagating to the parent when a table is created or emptied."""
        sizes = self.tables[word]
        weights = self.weights(word) if delta > 0 else sizes
        (table_index,) = self.chance.choices(range(len(weights)), weights)
        new_sizes = [
            size + delta * (i == table_index) for i, size in enumerate([*sizes, 0])
        ]
        self.tables[word] = [size for size in new_sizes if size]
        if len(self.tables[word]) != len(sizes) and not isinstance(self.parent, float):
            self.parent.move(word, delta)


def reference_scores(model, train_texts, eval_texts, sweeps=60):
    """Score texts by per-customer Gibbs sampling, averaging probabilities after ten burn-in sweeps."""
    train_bigrams = [
        bigram
        for text in train_texts
        for bigram in pairwise([None, *text.split(), None])
    ]
    rng = random.Random(0)
    parent = ReferenceRestaurant(
        model.parent_prior, 1 / (len({word for _, word in train_bigrams}) + 1), rng
    )
    restaurants = defaultdict(
        lambda: ReferenceRestaurant(model.context_prior, parent, rng)
    )
    mean_probs = Counter()
    eval_bigrams = {
        text: list(pairwise([None, *text.split(), None])) for text in eval_texts
    }
    for sweep in range(sweeps):
        for context, word in train_bigrams:
            for delta in (-1, 1) if sweep else (1,):
                restaurants[context].move(word, delta)
        for context, word in (
            {bigram for bigrams in eval_bigrams.values() for bigram in bigrams}
            if sweep >= 10
            else ()
        ):
            mean_probs[context, word] += restaurants[context].probability(word) / (
                sweeps - 10
            )
    return {
        text: sum(math.log10(mean_probs[bigram]) for bigram in bigrams)
        for text, bigrams in eval_bigrams.items()
    }


def assert_base_scores(scored_rows, records, is_training):
    metrics = [
        (row.doc_id, row.n_tokens, row.n_known, row.train_tokens, row.base_score)
        for row in scored_rows
    ]
    actual = sorted(metrics, key=str)
    expected = sorted(reference_base_scores(records, is_training), key=str)
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    assert [row[4] for row in actual] == pytest.approx(
        [row[4] for row in expected], rel=1e-9
    )


def test_gibbs_sampler_converges_to_exact_posterior():
    prior = Prior(0.6, 2.0)
    parent_probs = [0.3, 0.1]
    words = [0, 1, 0, 0, 1, 0, 0, 1]
    seatings = Counter({(): 1.0})
    for word in words:
        next_seatings = Counter()
        for tables, weight in seatings.items():
            next_seatings[(*tables, (word, 1))] += (
                weight * (2.0 + 0.6 * len(tables)) * parent_probs[word]
            )
            for i, (table_word, size) in enumerate(tables):
                if table_word == word:
                    next_seatings[
                        (*tables[:i], (word, size + 1), *tables[i + 1 :])
                    ] += weight * (size - 0.6)
        seatings = next_seatings
    expected = (
        np.bincount([len(tables) for tables in seatings], list(seatings.values()))
        / seatings.total()
    )

    rng, n_chains = np.random.default_rng(0), 40_000
    table_counts = np.full(n_chains, 2)
    for _ in range(8):
        odds = np.outer(prior.table_appetite(table_counts, rng), parent_probs).ravel()
        table_counts = (
            prior.draw_tables(np.tile([5, 3], n_chains), odds, rng)
            .reshape(-1, 2)
            .sum(axis=1)
        )
    assert np.bincount(table_counts, minlength=9) / n_chains == pytest.approx(
        expected, abs=0.01
    )


@pytest.mark.parametrize("odds", [0.05, 3.0, 60.0, 2000.0])
def test_table_counts_for_frequent_words_approximate_exact_mean(odds):
    log_weights = log_stirling_numbers(0.85, 600)[600] + np.arange(600) * math.log(odds)
    exact_mean = np.average(
        np.arange(1, 601), weights=np.exp(log_weights - log_weights.max())
    )
    samples = Prior(0.85, 1.0).draw_tables(
        np.full(5000, 600), np.full(5000, odds), np.random.default_rng(0)
    )
    assert samples.mean() == pytest.approx(exact_mean, rel=0.03)


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, medium_dir):
    scored_rows = language_model_scores(spark, medium_dir).collect()
    records = rows(read_corpus_table(spark, medium_dir), "doc_id", "text")
    assert_base_scores(
        scored_rows, records, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 10
    )
    held_out = [row for row in scored_rows if row.held_out]
    assert (
        0 > sum(row.score for row in held_out) > sum(row.base_score for row in held_out)
    )


def score_probes(spark, model, train_texts, eval_texts):
    records = list(enumerate(train_texts)) + [
        (-1 - i, text) for i, text in enumerate(eval_texts)
    ]
    return dict(
        rows(
            model.score(documents(spark, records), col("doc_id") >= 0).where(
                "doc_id < 0"
            ),
            "text",
            "score",
        )
    )


def test_scores_are_exact_when_only_one_seating_is_possible(spark):
    train_texts = ["a b c"]
    eval_texts = ["", "a b c", "c a", "unseen b"]
    assert score_probes(spark, FAST_MODEL, train_texts, eval_texts) == pytest.approx(
        reference_scores(FAST_MODEL, train_texts, eval_texts)
    )


def test_scores_match_reference_sampler_when_hot_contexts_are_split(spark):
    rng = random.Random(1)
    model = PitmanYorModel()
    words = [f"w{i}" for i in range(30)]
    texts = [
        " ".join(
            f"hot {word} {word}s" for word in rng.choices(words, range(1, 31), k=3)
        )
        for _ in range(130)
    ]
    train_texts = texts[:120]
    eval_texts = [*texts[120:], "w29s w29 unseen hot hot w3s w28 w27s"]
    expected = reference_scores(model, train_texts, eval_texts)
    assert score_probes(spark, model, train_texts, eval_texts) == pytest.approx(
        expected, rel=0.04
    )


def test_edge_case_scores_are_independent_of_partitioning_and_routing(request, spark):
    def collect_scores(num_partitions):
        docs_df = with_conflicting_columns(
            documents(spark, edge_case_documents(), num_partitions),
            "score",
            "is_training",
        )
        return FAST_MODEL.score(docs_df, col("doc_id") > 2).collect()

    scored_rows = collect_scores(1)
    assert_base_scores(
        scored_rows,
        edge_case_documents(),
        lambda doc_id: doc_id is not None and doc_id > 2,
    )
    assert all(
        -math.inf < row.score < 0 and row.is_training == "extra" for row in scored_rows
    )
    request.getfixturevalue("many_partitions")
    assert Counter(collect_scores(4)) == Counter(scored_rows)


@pytest.mark.parametrize("records", [[], [(1, "never seen")]])
def test_empty_training_set_yields_zero_scores(spark, records):
    scored_df = PitmanYorModel(burn_in=1, samples=1).score(
        documents(spark, records), lit(False)
    )
    assert rows(scored_df, "n_tokens", "n_known", "base_score", "score") == [
        (3, 0, 0.0, 0.0)
    ] * len(records)


def test_multi_pass_scoring_matches_single_pass(spark):
    def score_in_passes(num_passes):
        model = PitmanYorModel(burn_in=1, samples=1, scoring_passes=num_passes)
        return model.score(documents(spark, edge_case_documents()), col("doc_id") > 2)

    multi_pass_df = score_in_passes(3)
    assert (
        len(
            {
                path.rpartition("/")[0]
                for path in multi_pass_df.inputFiles()
                if "/sums" in path
            }
        )
        == 3
    )
    assert Counter(multi_pass_df.collect()) == Counter(score_in_passes(1).collect())
