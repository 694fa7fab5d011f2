"""Build per-document posting list profiles from an inverted index of word shingles.

Shingles that occur in exactly the same documents have identical posting lists, which are merged into one weighted
list. A near-duplicate therefore appears in a few lists instead of hundreds. Lists with a single document are dropped.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length

from orderloom.llm.arrays import (
    first_index_by_group,
    lengths_to_offsets,
    lengths_to_segment_ids,
    find_runs,
    mix_hash64,
    sum_by_group,
)
from orderloom.llm.corpus import store, total, utf8_texts
from orderloom.llm.parcels import (
    MessagesByKind,
    ShardMessage,
    Shards,
    reduce_messages,
    concat_payloads,
    map_to_messages,
    transform_messages,
    store_messages,
)
from orderloom.llm.words import window_hashes, word_hashes

_MAX_HOT_SHINGLES = 2**20
_MIN_REPORTED_DOC_FREQ = 4
_PROFILE_SCHEMA = "key long, size long, lists array<long>, weights array<long>, n_probing long, n_indexing long"


def _hash_shingles(rows: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and row indices of each text's distinct shingles, ordered by row.

    A text with at least one word but fewer than ``width`` is treated as a single shingle.
    """
    texts = [text.lower() for text in utf8_texts(rows)]
    hashes, n_words = word_hashes(texts)
    shingles, window_starts = window_hashes(hashes, n_words, width)
    row_idx = lengths_to_segment_ids(n_words)[window_starts]
    is_first = ~pd.Index(
        shingles + mix_hash64(np.arange(len(texts)))[row_idx]
    ).duplicated()
    shingles = shingles[is_first]
    row_idx = row_idx[is_first]

    short_rows = np.flatnonzero((n_words > 0) & (n_words < width))
    short_hashes = np.array(
        [xxhash.xxh3_64_intdigest(b" ".join(texts[row].split())) for row in short_rows],
        np.uint64,
    )
    insert_idx = np.searchsorted(row_idx, short_rows)
    return np.insert(shingles, insert_idx, short_hashes).view(np.int64), np.insert(
        row_idx, insert_idx, short_rows
    )


def _emit_shingle_stats(
    rows: pa.RecordBatch, width: int, shards: Shards
) -> Iterator[ShardMessage]:
    """Emit each document's shingle set size, and the document frequencies of shingles common within the batch."""
    shingles, row_idx = _hash_shingles(rows, width)
    keys = rows["key"].to_numpy()
    sizes = keys, np.bincount(row_idx, minlength=len(rows))
    yield ShardMessage(int(shards.of(keys[:1])[0]), "sizes", len(shingles), sizes)
    shingles.sort()
    starts, counts = find_runs(shingles)
    frequent = shingles[starts[counts >= _MIN_REPORTED_DOC_FREQ]]
    counts = counts[counts >= _MIN_REPORTED_DOC_FREQ]
    yield from shards.address("counts", shards.of(frequent), frequent, counts)


def _find_hot_shingles(_: int, mail: MessagesByKind, min_count: float) -> pa.Table:
    shingles, counts = concat_payloads(mail["counts"])
    shingle_idx, unique_shingles = pd.factorize(shingles)
    doc_freqs = sum_by_group(shingle_idx, counts, len(unique_shingles))
    return pa.table(
        {
            "shingle": unique_shingles[doc_freqs > min_count],
            "holders": doc_freqs[doc_freqs > min_count],
        }
    )


def _emit_postings(
    rows: pa.RecordBatch, width: int, shards: Shards, hot: Broadcast
) -> Iterator[ShardMessage]:
    """Emit postings partitioned by shingle. Postings of hot shingles are partitioned by document to avoid skew."""
    shingles, row_idx = _hash_shingles(rows, width)
    keys = rows["key"].to_numpy()[row_idx]
    is_hot = hot.value.index.get_indexer(shingles) >= 0
    return shards.address(
        "postings", shards.of(np.where(is_hot, keys, shingles)), shingles, keys
    )


def _assign_posting_list_ids(
    _: int, mail: MessagesByKind, shards: Shards, hot: Broadcast
) -> Iterator[ShardMessage]:
    """Assign ids to shared posting lists and emit their entries partitioned by document.

    A list's id is a hash of its document keys, or the shingle hash if the shingle is hot.
    """
    if mail["sizes"]:
        keys, sizes = concat_payloads(mail["sizes"])
        yield from shards.address("sizes", shards.of(keys), keys, sizes)
    if not mail["postings"]:
        return
    shingles, keys = concat_payloads(mail["postings"])
    shingle_idx, unique_shingles = pd.factorize(shingles)
    list_ids = sum_by_group(shingle_idx, mix_hash64(keys), len(unique_shingles))
    lengths = np.bincount(shingle_idx)
    hot_idx = hot.value.index.get_indexer(unique_shingles)
    is_hot = hot_idx >= 0
    list_ids[is_hot], lengths[is_hot] = (
        unique_shingles[is_hot],
        hot.value.to_numpy()[hot_idx[is_hot]],
    )

    is_shared = (lengths > 1)[shingle_idx]
    keys = keys[is_shared]
    list_ids = list_ids[shingle_idx[is_shared]]
    lengths = lengths[shingle_idx[is_shared]]
    entry_idx, _ = pd.factorize(mix_hash64(list_ids).view(np.int64) + keys)
    first_idx = first_index_by_group(entry_idx)
    entries = (
        keys[first_idx],
        list_ids[first_idx],
        lengths[first_idx],
        np.bincount(entry_idx),
    )
    yield from shards.address("lists", shards.of(keys[first_idx]), *entries)


def _assemble_profiles(_: int, mail: MessagesByKind, percent: int) -> pa.Table:
    keys, sizes = concat_payloads(mail["sizes"])
    entry_keys, list_ids, lengths, weights = (
        concat_payloads(mail["lists"]) or [np.zeros(0, np.int64)] * 4
    )
    row_idx = pd.Index(keys).get_indexer(entry_keys)
    order = np.lexsort([list_ids, lengths, row_idx])
    starts, _ = find_runs(row_idx[order], list_ids[order])
    row_idx = row_idx[order[starts]]
    list_ids = list_ids[order[starts]]
    weights = np.add.reduceat(weights[order], starts)

    offsets = lengths_to_offsets(np.bincount(row_idx, minlength=len(keys)))
    cumulative_weights = lengths_to_offsets(weights)
    suffix_weights = cumulative_weights[offsets[row_idx + 1]] - cumulative_weights[:-1]
    in_probe_prefix = 100 * suffix_weights >= percent * sizes[row_idx]
    in_index_prefix = (100 + percent) * suffix_weights >= 2 * percent * sizes[row_idx]
    return pa.table(
        {
            "key": keys,
            "size": sizes,
            "lists": pa.ListArray.from_arrays(offsets, list_ids),
            "weights": pa.ListArray.from_arrays(offsets, weights),
            "n_probing": np.bincount(row_idx[in_probe_prefix], minlength=len(keys)),
            "n_indexing": np.bincount(row_idx[in_index_prefix], minlength=len(keys)),
        }
    )


def build_posting_list_profiles(
    texts: DataFrame, width: int, percent: int, shard_bytes: int
) -> DataFrame:
    """Return each ``key``'s shingle set ``size``, shared posting ``lists`` (shortest first) and their ``weights``.

    ``n_probing`` and ``n_indexing`` are the lengths used for prefix filtering. If two sets have a Jaccard similarity
    of at least ``percent``, their first common list is among the first ``n_probing`` of the larger set and the first
    ``n_indexing`` of the smaller set, since the weight remaining at any later list cannot reach the threshold.

    Hot shingles are broadcast. Each accounts for more than 1/2^20 of all postings, so there are fewer than 2^20.
    """
    n_bytes = total(texts, octet_length("text"))
    shingle_shards = Shards.holding(n_bytes, shard_bytes)
    document_shards = Shards.holding(n_bytes, 2 * shard_bytes)
    stats = store_messages(
        map_to_messages(
            texts, partial(_emit_shingle_stats, width=width, shards=shingle_shards)
        ),
        "census",
    )
    sizes = stats.where(col("kind") == "sizes")
    counts = stats.where(col("kind") == "counts")

    min_count = total(sizes, "load") / min(8 * shingle_shards.count, _MAX_HOT_SHINGLES)
    hot_table = reduce_messages(
        counts,
        partial(_find_hot_shingles, min_count=min_count),
        "shingle long, holders long",
    ).toArrow()
    hot = texts.sparkSession.sparkContext.broadcast(
        pd.Series(hot_table["holders"].to_numpy(), hot_table["shingle"].to_numpy())
    )

    postings = map_to_messages(
        texts, partial(_emit_postings, width=width, shards=shingle_shards, hot=hot)
    )
    posting_lists = transform_messages(
        postings.union(sizes),
        partial(_assign_posting_list_ids, shards=document_shards, hot=hot),
    )
    return store(
        reduce_messages(
            posting_lists, partial(_assemble_profiles, percent=percent), _PROFILE_SCHEMA
        ),
        "profiles",
    )
