"""Removal of boilerplate lines shared by many documents, such as menus and licence notices."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    isnull,
    lit,
    octet_length,
    replace,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
)

from orderloom.llm.arrays import (
    first_index_by_group,
    lengths_to_segment_ids,
    concat_ranges,
    sum_by_group,
)
from orderloom.llm.corpus import Corpus, total, utf8_texts, text_or_empty
from orderloom.llm.parcels import (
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
from orderloom.llm.perfect_hash import PerfectHash

# A line's 128-bit digest, split into three independent fields.
_DIGEST_DTYPE = np.dtype([("hash", "<u8"), ("fingerprint", "<u4"), ("route", "<u4")])


def _compute_line_digests(
    batch: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the digest, row index and line number of each normalized, non-blank line."""
    texts = [text.lower().split(b"\n") for text in utf8_texts(batch)]
    keys = [line.strip() for lines in texts for line in lines]
    n_lines = np.array([len(lines) for lines in texts])
    is_nonblank = np.array([bool(key) for key in keys])
    digests = np.frombuffer(
        b"".join(xxhash.xxh3_128_digest(key) for key in keys if key), _DIGEST_DTYPE
    )
    return (
        digests,
        lengths_to_segment_ids(n_lines)[is_nonblank],
        concat_ranges(np.zeros_like(n_lines), n_lines)[is_nonblank],
    )


def _build_shard(shard: int, mail: MessagesByKind) -> Iterator[ShardMessage]:
    hashes, fingerprints, n_documents, n_lines = concat_payloads(mail["counts"])
    unique_hashes = pd.unique(hashes)
    perfect_hash = PerfectHash.build(unique_hashes)
    slots = perfect_hash.slots(hashes)
    slot_fingerprints = np.zeros(len(unique_hashes), np.uint32)
    slot_fingerprints[slots] = fingerprints
    counts = sum_by_group(slots, n_documents, len(unique_hashes))
    arrays = [
        *perfect_hash,
        slot_fingerprints,
        counts.astype(np.min_scalar_type(counts.max())),
    ]
    yield ShardMessage(shard, "index", int(n_lines.sum()), arrays)


def _probe_shard(
    index: list[ShardMessage], hashes: np.ndarray, fingerprints: np.ndarray
) -> np.ndarray:
    """Look up the document frequency of each line."""
    bits, level_words, slot_fingerprints, counts = concat_payloads(index)
    slots = PerfectHash(bits, level_words).slots(hashes)
    return np.where(
        (slots >= 0) & (slot_fingerprints[slots] == fingerprints), counts[slots], 0
    )


@dataclass(frozen=True)
class LineIndex:
    """The document frequency of each distinct line in a corpus, stored in about five bytes per line.

    A line's key is the line with ASCII whitespace trimmed and ASCII letters lowercased. Each shard has a minimal
    perfect hash function over its key hashes, which indexes a fingerprint array and a count array. Neither lines nor
    hashes are stored. The 32-bit fingerprints reject lines that are not in the corpus.
    """

    arrays: DataFrame
    shards: Shards

    @classmethod
    def build(
        cls, documents: DataFrame, lines_per_shard: int = 1_000_000
    ) -> "LineIndex":
        """Build the index from all rows. Counts are pre-aggregated map-side to limit skew from hot lines."""
        texts = documents.select(text_or_empty().alias("text"))
        n_newlines = octet_length("text") - octet_length(replace("text", lit("\n")))
        shards = Shards.holding(total(texts, n_newlines + 1), lines_per_shard)

        def count_lines(batch: pa.RecordBatch) -> Iterator[ShardMessage]:
            digests, row_ids, _ = _compute_line_digests(batch)
            line_ids, _ = pd.factorize(digests["hash"])
            unique_digests = digests[first_index_by_group(line_ids)]
            n_documents = np.bincount(
                pd.unique(line_ids * len(batch) + row_ids) // len(batch)
            )
            counts = (
                unique_digests["hash"],
                unique_digests["fingerprint"],
                n_documents,
                np.bincount(line_ids),
            )
            return shards.address("counts", shards.of(unique_digests["route"]), *counts)

        counts = map_to_messages(texts.sortWithinPartitions("text"), count_lines)
        return cls(
            store_messages(transform_messages(counts, _build_shard), "line-index"),
            shards,
        )

    def common_lines(self, corpus: Corpus, min_documents: int) -> DataFrame:
        """Return the ``key`` and ``line`` number of ``corpus`` lines with document frequency >= ``min_documents``.

        The index grows with the corpus, so it is never collected in one place; probes are shuffled to the shards
        instead. Shards with hot lines are replicated, and their probes are spread across the replicas.
        """
        shards = self.shards
        index_messages, replicas = replicate_hot_shards(
            self.arrays, self.arrays, shards
        )

        def build_probes(batch: pa.RecordBatch) -> Iterator[ShardMessage]:
            digests, row_ids, line_numbers = _compute_line_digests(batch)
            keys = batch["key"].to_numpy()[row_ids]
            shard_ids = shards.of(digests["route"])
            return replicas.address(
                "probes",
                shard_ids,
                keys,
                line_numbers,
                digests["hash"],
                digests["fingerprint"],
            )

        def find_common_lines(_: int, mail: MessagesByKind) -> pa.Table:
            if not (mail["index"] and mail["probes"]):
                return pa.schema({"key": pa.int64(), "line": pa.int64()}).empty_table()
            keys, line_numbers, hashes, fingerprints = concat_payloads(mail["probes"])
            is_common = (
                _probe_shard(mail["index"], hashes, fingerprints) >= min_documents
            )
            return pa.table({"key": keys[is_common], "line": line_numbers[is_common]})

        probes = map_to_messages(corpus.texts(distinct=True), build_probes)
        return reduce_messages(
            index_messages.union(probes), find_common_lines, "key long, line long"
        )


def drop_common_lines(
    documents: DataFrame, min_documents: int = 10, index: LineIndex | None = None
) -> DataFrame:
    """Remove from each ``text`` the lines whose normalized form appears in at least ``min_documents`` documents.

    Counts come from ``index``, which is built from ``documents`` by default. Texts are split on line feeds and the
    remaining lines are rejoined. Blank lines are always kept. A line repeated within a document counts once, while
    duplicate rows count separately regardless of ``doc_id``. A null or empty text counts as one blank line and is left
    unchanged.

    Adds ``n_lines`` (the original line count) and ``dropped_lines`` (zero-based line numbers), replacing any existing
    columns with these names. Every input row is returned, and empty input gives empty output.
    """
    corpus = Corpus(documents)
    common_lines = (index or LineIndex.build(documents)).common_lines(
        corpus, min_documents
    )
    dropped_lines = common_lines.groupBy("key").agg(
        sort_array(collect_list("line")).alias("dropped_lines")
    )

    lines = split(text_or_empty(), "\n")
    kept_indices = array_except(sequence(lit(0), col("n_lines") - 1), "dropped_lines")
    # The outer transform binds the split text to a lambda variable, so it is not split again for every line.
    kept_lines = transform(
        array(lines), lambda all_lines: transform(kept_indices, lambda i: all_lines[i])
    )[0]
    return (
        corpus.attach(dropped_lines)
        .withColumn("n_lines", size(lines).cast("long"))
        .withColumn(
            "text",
            when(isnull("dropped_lines"), col("text")).otherwise(
                array_join(kept_lines, "\n")
            ),
        )
        .withColumn("dropped_lines", coalesce("dropped_lines", array()))
    )
