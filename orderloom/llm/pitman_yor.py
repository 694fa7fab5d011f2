"""Score documents with a hierarchical Pitman-Yor language model.

The model uses the Chinese restaurant process representation. Each context word has a restaurant whose dishes are the
words that follow it. Each of its tables is a customer in a shared parent restaurant with a uniform base distribution.

Both levels stay distributed. Context restaurants are sharded by context, with hot contexts split by word across
several shards to limit skew. The parent is sharded by word. Each Gibbs sweep resamples every context shard given the
others' previous counts, aggregates the new table counts on the parent shards, resamples those, and sends their counts
back.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, when

from orderloom.llm.arrays import (
    first_index_by_group,
    lengths_to_offsets,
    lengths_to_segment_ids,
    find_runs,
    mix_hash64,
    stable_argsort,
    sum_by_group,
)
from orderloom.llm.corpus import Corpus, store, total, utf8_texts
from orderloom.llm.parcels import (
    ShardReplicas,
    MessagesByKind,
    ShardMessage,
    Shards,
    reduce_messages,
    concat_payloads,
    map_to_messages,
    transform_messages,
    store_messages,
    replicate_hot_shards,
)
from orderloom.llm.restaurants import Prior
from orderloom.llm.words import word_hashes
from orderloom.operators.columns import union_all

# The end-of-text token is also the context of a text's first word.
_BOUNDARY_TOKEN = 0
# Frequent words are encoded as their rank, which is below this bound. Other words are encoded as hashes above it.
_MAX_RANKS = 2**22
_BASE_SMOOTHING = 0.1
# Log probabilities are summed in fixed point with this unit, so the result does not depend on summation order.
_LOG_UNIT = 2.0**-32
_SCORE_COLUMNS = ("n_tokens", "n_unknown", "base_cost", "cost")
_SCORE_SCHEMA = ", ".join(f"{name} long" for name in ("key", *_SCORE_COLUMNS))


def _hash_tokens(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the 63-bit hash and row index of every token."""
    hashes, n_words = word_hashes([text.lower() for text in utf8_texts(rows)])
    words = np.maximum((mix_hash64(hashes) >> np.uint64(1)).view(np.int64), _MAX_RANKS)
    return np.insert(
        words, lengths_to_offsets(n_words)[1:], _BOUNDARY_TOKEN
    ), lengths_to_segment_ids(n_words + 1)


def _emit_word_counts(rows: pa.RecordBatch, shards: Shards) -> Iterator[ShardMessage]:
    words, counts = np.unique(_hash_tokens(rows)[0], return_counts=True)
    return shards.address("words", shards.of(words), words, counts)


def _count_words(_: int, mail: MessagesByKind) -> pa.Table:
    words, counts = concat_payloads(mail["words"])
    word_idx, unique_words = pd.factorize(words)
    return pa.table(
        {
            "word": unique_words,
            "count": sum_by_group(word_idx, counts, len(unique_words)),
        }
    )


def _hash_bigrams(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mix_hash64(contexts).view(np.int64) + words


class _ContextShard(NamedTuple):
    """A context shard's sorted ``contexts`` and ``words``, with the indices and counts of its repeated bigrams.

    Most bigrams have one customer, or none if they occur only outside the training set. Their table counts are fixed,
    so the Gibbs sweeps need only their totals.
    """

    contexts: np.ndarray
    words: np.ndarray
    lone_by_context: np.ndarray
    lone_by_word: np.ndarray
    context_of: np.ndarray
    word_of: np.ndarray
    customers: np.ndarray

    def by_context(self, tables: np.ndarray) -> list[np.ndarray]:
        """Return customer and table counts per context, given the repeated bigrams' ``tables``."""
        return [
            self.lone_by_context + sum_by_group(self.context_of, n, len(self.contexts))
            for n in (self.customers, tables)
        ]

    def by_word(self, tables: np.ndarray) -> list[np.ndarray]:
        """Return customer and table counts per word, given the repeated bigrams' ``tables``."""
        return [
            self.lone_by_word + sum_by_group(self.word_of, n, len(self.words))
            for n in (self.customers, tables)
        ]


class _SeatingSample(NamedTuple):
    """One context shard's Gibbs sample: counts per repeated bigram, per context across shards, and per parent word."""

    tables: np.ndarray
    context_customers: np.ndarray
    context_tables: np.ndarray
    word_counts: np.ndarray
    parent_customers: np.ndarray
    parent_tables: np.ndarray


@dataclass(frozen=True)
class _ShardedSampler:
    """Shard layout and per-shard operations. ``parent_totals`` holds the parent's (customers, tables) per sweep."""

    frequent: Broadcast
    n_tokens: int
    n_words: int
    context_shards: Shards
    parent_shards: Shards
    context_prior: Prior
    parent_prior: Prior
    seed: int
    parent_totals: tuple[tuple[int, int], ...] = ()

    def _spread(self, contexts: np.ndarray) -> np.ndarray:
        """Return how many shards each context is split across, limiting each split to 1/8 of a shard's load."""
        n_shards = self.context_shards.count
        frequencies = self.frequent.value.to_numpy()[: 8 * n_shards] / max(
            self.n_tokens, 1
        )
        n_splits = np.append(
            np.clip(np.ceil(8 * n_shards * frequencies), 1, n_shards), 1
        ).astype(np.int64)
        return n_splits[np.minimum(contexts, len(frequencies))]

    def _pairs(
        self, rows: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the context, word, row index and context shard of every token."""
        hashes, row_idx = _hash_tokens(rows)
        ranks = self.frequent.value.index.get_indexer(hashes)
        words = np.where(ranks >= 0, ranks, np.maximum(hashes, _MAX_RANKS - 1))
        contexts = np.roll(words, 1)
        # The context hash's high bits select the base shard. The word hash's low bits salt contexts that are split.
        targets = np.roll(hashes >> 32, 1) + (
            (hashes & (2**31 - 1)) * self._spread(contexts) >> 31
        )
        return contexts, words, row_idx, targets % self.context_shards.count

    def send_counts(self, rows: pa.RecordBatch) -> Iterator[ShardMessage]:
        contexts, words, row_idx, targets = self._pairs(rows)
        bigram_idx, unique_bigrams = pd.factorize(_hash_bigrams(contexts, words))
        first_idx = first_index_by_group(bigram_idx)
        is_training = rows["is_training"].to_numpy(zero_copy_only=False)[row_idx]
        counts = [
            np.bincount(bigram_idx[mask], minlength=len(unique_bigrams))
            for mask in (is_training, ~is_training)
        ]
        return self.context_shards.address(
            "counts", targets[first_idx], contexts[first_idx], words[first_idx], *counts
        )

    def write_menus(self, shard: int, mail: MessagesByKind) -> Iterator[ShardMessage]:
        contexts, words, customers, held_out = concat_payloads(mail["counts"])
        (context_idx, contexts), (word_idx, words) = pd.factorize(
            contexts, sort=True
        ), pd.factorize(words, sort=True)
        bigrams = context_idx * len(words) + word_idx
        order = stable_argsort(bigrams)
        starts, _ = find_runs(bigrams[order])
        context_idx, word_idx = np.divmod(bigrams[order[starts]], len(words))
        customers = np.add.reduceat(customers[order], starts)
        repeated, fixed, singletons = (
            np.flatnonzero(mask)
            for mask in (customers > 1, customers <= 1, customers == 1)
        )
        sums = np.bincount(
            context_idx[singletons], minlength=len(contexts)
        ), np.bincount(word_idx[singletons], minlength=len(words))
        shard_data = _ContextShard(
            contexts,
            words,
            *sums,
            context_idx[repeated],
            word_idx[repeated],
            customers[repeated],
        )
        yield ShardMessage(
            shard, "menus", int(customers.sum() + held_out.sum()), shard_data
        )
        yield ShardMessage(
            shard, "settled", 0, [context_idx[fixed], word_idx[fixed], customers[fixed]]
        )

    def _replies(
        self, requested_words: np.ndarray, messages: Iterable[ShardMessage]
    ) -> list[np.ndarray]:
        """Return the parent shards' replies, aligned with ``requested_words``."""
        senders, *replies = concat_payloads(messages)
        indices = np.empty(len(requested_words), np.int64)
        indices[stable_argsort(self.parent_shards.of(requested_words))] = (
            stable_argsort(senders)
        )
        return [column[indices] for column in replies]

    def _seating(
        self, shard_data: _ContextShard, mail: MessagesByKind, sweep: int
    ) -> _SeatingSample:
        (tables,) = concat_payloads(mail[f"tables {sweep}"])
        totals = shard_data.by_context(tables)
        if (is_split := self._spread(shard_data.contexts) > 1).any():
            totals[0][is_split], totals[1][is_split] = self._replies(
                shard_data.contexts[is_split], mail[f"split {sweep}"]
            )
        return _SeatingSample(
            tables, *totals, *self._replies(shard_data.words, mail[f"words {sweep}"])
        )

    def _parent_masses(
        self, seating: _SeatingSample, sweep: int
    ) -> tuple[np.ndarray, float]:
        """Return the parent's predictive word weights and normalizer, with one uniform share for unseen words."""
        prior, (customers, tables) = self.parent_prior, self.parent_totals[sweep]
        uniform = prior.parent_mass(tables) / (self.n_words + 1)
        return (
            prior.own_mass(seating.parent_customers, seating.parent_tables) + uniform,
            prior.strength + customers,
        )

    def reseat_contexts(
        self, shard: int, mail: MessagesByKind
    ) -> Iterator[ShardMessage]:
        """Resample a shard's table counts (initially one per bigram) and send the totals to the parent shards."""
        sweep = len(self.parent_totals)
        shard_data = _ContextShard(*concat_payloads(mail["menus"]))
        rng = np.random.default_rng([self.seed, sweep, 1, shard])
        tables = np.minimum(shard_data.customers, 1)
        if sweep:
            prev_seating = self._seating(shard_data, mail, sweep - 1)
            masses, total_mass = self._parent_masses(prev_seating, sweep - 1)
            parent_probs = np.zeros(len(masses))
            is_used = np.bincount(shard_data.word_of, minlength=len(masses)) > 0
            parent_probs[is_used] = rng.gamma(masses[is_used]) / total_mass
            table_weights = self.context_prior.table_appetite(
                prev_seating.context_tables, rng
            )
            odds = (
                table_weights[shard_data.context_of] * parent_probs[shard_data.word_of]
            )
            tables = self.context_prior.draw_tables(shard_data.customers, odds, rng)
        yield ShardMessage(shard, f"tables {sweep}", 0, [tables])

        is_split = self._spread(shard_data.contexts) > 1
        updates = {
            "words": [shard_data.words, *shard_data.by_word(tables)],
            "split": [
                column[is_split]
                for column in (shard_data.contexts, *shard_data.by_context(tables))
            ],
        }
        for kind, (words, *counts) in updates.items():
            senders = np.full(len(words), shard)
            yield from self.parent_shards.address(
                kind, self.parent_shards.of(words), senders, words, *counts
            )

    def reseat_parent(self, shard: int, mail: MessagesByKind) -> Iterator[ShardMessage]:
        """Sum the context shards' counts, resample the parent with their tables as customers, and reply to each."""
        sweep = len(self.parent_totals)
        yield from mail[f"tables {sweep}"]
        for kind in ("words", "split"):
            if not mail[kind]:
                continue
            senders, requested_words, *partial_counts = concat_payloads(mail[kind])
            word_idx, words = pd.factorize(requested_words, sort=True)
            totals = [
                sum_by_group(word_idx, counts, len(words)) for counts in partial_counts
            ]
            if kind == "words":
                # All parent shards must sample the same auxiliary variable.
                prev_tables = self.parent_totals[-1][1] if sweep else self.n_words
                table_weight = self.parent_prior.table_appetite(
                    prev_tables, np.random.default_rng([self.seed, sweep])
                )
                odds = np.full(len(words), table_weight / (self.n_words + 1))
                rng = np.random.default_rng([self.seed, sweep, 2, shard])
                totals.append(self.parent_prior.draw_tables(totals[1], odds, rng))
                yield ShardMessage(shard, "parent customers", int(totals[1].sum()))
                yield ShardMessage(shard, "parent tables", int(totals[2].sum()))
            replies = np.full(len(requested_words), shard), *[
                counts[word_idx] for counts in totals
            ]
            yield from self.context_shards.address(f"{kind} {sweep}", senders, *replies)

    def send_tokens(
        self, rows: pa.RecordBatch, lanes: ShardReplicas, shards: range
    ) -> Iterator[ShardMessage]:
        """Send the document key and bigram hash of each token assigned to one of the given context ``shards``."""
        contexts, words, row_idx, targets = self._pairs(rows)
        selected = np.flatnonzero((targets >= shards.start) & (targets < shards.stop))
        keys = rows["key"].to_numpy()[row_idx[selected]]
        return lanes.address(
            "tokens",
            targets[selected],
            keys,
            _hash_bigrams(contexts[selected], words[selected]),
        )

    def score_tokens(
        self, _: int, mail: MessagesByKind, samples: range, by_document: Shards
    ) -> Iterator[ShardMessage]:
        """Average each bigram's predictive probability over the samples and emit partial sums per document."""
        if not mail["tokens"]:
            return
        shard_data, prior, probs = (
            _ContextShard(*concat_payloads(mail["menus"])),
            self.context_prior,
            0.0,
        )
        fixed = concat_payloads(mail["settled"])
        context_idx, word_idx, customers = map(
            np.concatenate, zip(shard_data[-3:], fixed, strict=True)
        )
        for sweep in samples:
            seating = self._seating(shard_data, mail, sweep)
            masses, total_mass = self._parent_masses(seating, sweep)
            backoff_mass = (
                prior.parent_mass(seating.context_tables)[context_idx]
                * (masses / total_mass)[word_idx]
            )
            probs += (
                prior.own_mass(customers, np.concatenate([seating.tables, fixed[-1]]))
                + backoff_mass
            )
        probs /= (
            len(samples) * (prior.strength + seating.context_customers)[context_idx]
        )
        base_probs = (seating.word_counts + _BASE_SMOOTHING) / (
            self.n_tokens + _BASE_SMOOTHING * (self.n_words + 1)
        )
        base_log_probs, log_probs = (
            np.rint(np.log10(p) / _LOG_UNIT).astype(np.int64)
            for p in (base_probs, probs)
        )

        keys, bigrams = concat_payloads(mail["tokens"])
        bigram_lookup = pd.Index(
            _hash_bigrams(shard_data.contexts[context_idx], shard_data.words[word_idx])
        )
        bigram_idx = bigram_lookup.get_indexer(bigrams)
        word_idx = word_idx[bigram_idx]
        key_idx, keys = pd.factorize(keys, sort=True)
        metrics = (
            (seating.word_counts == 0)[word_idx],
            -base_log_probs[word_idx],
            -log_probs[bigram_idx],
        )
        sums = np.bincount(key_idx), *[
            sum_by_group(key_idx, metric, len(keys)) for metric in metrics
        ]
        yield from by_document.address("sums", by_document.of(keys), keys, *sums)


def _aggregate_scores(_: int, mail: MessagesByKind) -> pa.Table:
    keys, *metrics = concat_payloads(mail["sums"])
    key_idx, keys = pd.factorize(keys)
    return pa.table(
        [keys, *[sum_by_group(key_idx, metric, len(keys)) for metric in metrics]],
        ["key", *_SCORE_COLUMNS],
    )


@dataclass(frozen=True)
class PitmanYorModel:
    """A Pitman-Yor bigram model fitted with ``burn_in`` Gibbs sweeps followed by ``samples`` sampling sweeps.

    Shards are scored in up to ``scoring_passes`` batches. Each pass rereads the texts, and only that pass's shuffle
    data is on disk.
    """

    context_prior: Prior = Prior(discount=0.85, strength=10.0)
    parent_prior: Prior = Prior(discount=0.7, strength=10.0)
    burn_in: int = 3
    samples: int = 3
    seed: int = 0
    shard_bytes: int = 10 * 2**20
    scoring_passes: int = 2

    def _franchise(self, texts: DataFrame) -> _ShardedSampler:
        """Build the sampler, broadcasting training words with relative frequency above 2^-22 (fewer than 2^22)."""
        by_context = Shards.holding(
            total(texts, octet_length("text") + 1), self.shard_bytes
        )
        by_word = Shards(by_context.count // 4)
        word_counts = map_to_messages(
            texts.where("is_training"), partial(_emit_word_counts, shards=by_word)
        )
        vocabulary = store(
            reduce_messages(word_counts, _count_words, "word long, count long"),
            "vocabulary",
        )
        n_tokens = total(vocabulary, "count")
        ranked = vocabulary.where(
            col("count") > max(n_tokens / (_MAX_RANKS - 1), 1)
        ).toArrow()
        ranked = ranked.sort_by([("count", "descending"), ("word", "ascending")])
        frequent_counts = pd.Series(
            ranked["count"].to_numpy(), ranked["word"].to_numpy()
        )
        broadcast_counts = texts.sparkSession.sparkContext.broadcast(frequent_counts)
        priors = self.context_prior, self.parent_prior
        return _ShardedSampler(
            broadcast_counts,
            n_tokens,
            vocabulary.count(),
            by_context,
            by_word,
            *priors,
            self.seed,
        )

    def score(self, documents: DataFrame, is_training: Column) -> DataFrame:
        """Train on the rows where ``is_training`` is true and add score columns to all rows.

        Each text is tokenized into ASCII-lowercased words, compared by 63-bit hash, followed by one end token.

        - ``n_tokens``: the token count, of which ``n_known`` occur among the ``train_tokens`` training tokens.
        - ``base_score``: the text's log10 probability under a unigram model with additive smoothing of 0.1.
        - ``score``: its log10 probability using the predictive probabilities averaged over the samples.
        - ``perplexity``: ``10 ** (-score / n_tokens)``.

        A null or empty text has only the end token. Duplicate rows each count in training and get equal scores, and
        ``doc_id`` may be null or duplicated. A null ``is_training`` is treated as false. With no training rows, every
        token is the unknown word and has probability 1. Input columns with these names are overwritten, and empty
        input gives empty output. Scores are deterministic for given documents and ``seed``, regardless of partitioning.
        """
        if self.burn_in < 1 or self.samples < 1:
            raise ValueError("burn_in and samples must be positive")
        if self.scoring_passes < 1:
            raise ValueError("scoring_passes must be positive")
        corpus = Corpus(documents)
        texts = corpus.texts(coalesce(is_training, lit(False)).alias("is_training"))
        sampler = self._franchise(texts)
        by_context = sampler.context_shards
        by_word = sampler.parent_shards
        bigrams = store_messages(
            transform_messages(
                map_to_messages(texts, sampler.send_counts), sampler.write_menus
            ),
            "pairs",
        )
        shard_data = bigrams.where(col("kind") == "menus")

        samples = range(self.burn_in, self.burn_in + self.samples)
        state = shard_data
        sampled = bigrams
        for sweep in range(samples.stop):
            updates = transform_messages(state, sampler.reseat_contexts)
            seating = store_messages(
                transform_messages(updates, sampler.reseat_parent), "seating"
            )
            loads = [
                when(col("kind") == f"parent {name}", col("load"))
                for name in ("customers", "tables")
            ]
            totals = tuple(
                count or 0 for count in seating.agg(*map(F.sum, loads)).first()
            )
            sampler = replace(sampler, parent_totals=(*sampler.parent_totals, totals))
            seating = seating.where(~col("kind").startswith("parent"))
            state = shard_data.union(seating)
            if sweep in samples:
                sampled = sampled.union(seating)

        model, replicas = replicate_hot_shards(sampled, shard_data, by_context)
        by_document = Shards(by_context.count // 2)
        score_tokens = partial(
            sampler.score_tokens, samples=samples, by_document=by_document
        )

        def score_shards(shards: range) -> DataFrame:
            tokens = map_to_messages(
                corpus.texts(distinct=True),
                partial(sampler.send_tokens, lanes=replicas, shards=shards),
            )
            model_slice = model.where(
                col("shard").between(shards.start, shards.stop - 1)
            )
            return store(
                reduce_messages(
                    transform_messages(model_slice.union(tokens), score_tokens),
                    _aggregate_scores,
                    _SCORE_SCHEMA,
                ),
                "sums",
            )

        step = math.ceil(by_context.count / self.scoring_passes)
        partial_sums = union_all(
            score_shards(range(start, start + step))
            for start in range(0, by_context.count, step)
        )
        scores = partial_sums.groupBy("key").agg(
            F.sum("n_tokens").alias("n_tokens"),
            F.sum(col("n_tokens") - col("n_unknown")).alias("n_known"),
            (F.sum("base_cost") * -_LOG_UNIT).alias("base_score"),
            (F.sum("cost") * -_LOG_UNIT).alias("score"),
        )
        scores = scores.withColumns(
            {
                "train_tokens": lit(sampler.n_tokens).cast("long"),
                "perplexity": F.pow(10.0, -col("score") / col("n_tokens")),
            }
        )
        return corpus.attach(scores)
