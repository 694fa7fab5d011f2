"""Exact substring deduplication: remove long byte strings that also occur in an earlier document.

The corpus is too large to index on one machine, so windows (substrings of the minimum length) are partitioned across
run-length indexes by their *anchor*, or minimizer: the substring of about half their length with the smallest hash.
Identical windows have the same anchor and so go to the same index. Consecutive windows usually share an anchor too,
and are shuffled together as one *segment* of text.

1. Filter out exact duplicates of earlier documents, so that a large group of duplicates is matched only once.
2. Shuffle only the anchors to find those that occur in multiple documents. Only their segments can contain a match.
3. Shuffle those segments to their shards, index them, and find long matches using matching statistics.
4. Group the matches by document and merge them into spans.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    make_valid_utf8,
    octet_length,
    sha2,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from orderloom.llm.arrays import (
    hash_to_bucket,
    sliding_uint64,
    first_index_by_group,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_start_mask,
    find_runs,
    mix_hash64,
    stable_argsort,
)
from orderloom.llm.corpus import Corpus, store, total, utf8_texts, text_or_empty
from orderloom.llm.parcels import (
    MessagesByKind,
    ShardMessage,
    Shards,
    reduce_messages,
    concat_payloads,
    map_to_messages,
    transform_messages,
)
from orderloom.llm.run_length_index import RunLengthIndex
from orderloom.operators.joins import lookup

_MAX_DOC_ID = 2**63 - 1
_LOW_32_MASK = np.uint64(2**32 - 1)
# Scan and index text in chunks small enough for their arrays to fit in the CPU cache.
_SCAN_BYTES = 2**16
_INDEX_BYTES = 2**17
_SEGMENT_BATCH_SIZE = 2**16


class _Stretches(NamedTuple):
    """Segments of ``n_windows`` consecutive windows sharing an anchor.

    ``start`` is a byte offset into the batch's concatenated texts.
    """

    anchor: np.ndarray
    row: np.ndarray
    start: np.ndarray
    n_windows: np.ndarray

    def take(self, indexer: np.ndarray | slice) -> "_Stretches":
        return _Stretches(*[column[indexer] for column in self])

    def extended(self, other: "_Stretches") -> "_Stretches":
        return _Stretches(*map(np.concatenate, zip(self, other, strict=True)))


def _anchor_bytes(width: int) -> int:
    return width // 16 * 8


def _find_anchor_runs(data: bytes, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and anchor hash of each run of windows that share an anchor."""
    blocks = sliding_uint64(data).copy()
    n_hashes = len(data) - _anchor_bytes(width) + 1
    hashes = np.zeros(n_hashes, np.uint64)
    for offset in range(0, _anchor_bytes(width), 8):
        hashes = mix_hash64(hashes ^ blocks[offset : offset + n_hashes])
    minimizers = hashes & ~_LOW_32_MASK | np.arange(n_hashes, dtype=np.uint64)
    n_covered = 1
    n_candidates = width - _anchor_bytes(width) + 1
    while step := min(n_covered, n_candidates - n_covered):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        n_covered = n_covered + step
    starts = np.flatnonzero(run_start_mask(minimizers))
    # A hash collision only puts different anchors in the same index, so 48 bits are enough.
    return starts, (
        hashes[minimizers[starts] & _LOW_32_MASK] & np.uint64(2**48 - 1)
    ).view(np.int64)


def _split_into_segments(
    data: bytes, text_offsets: np.ndarray, width: int
) -> _Stretches:
    """Split concatenated texts into segments covering every window that does not cross a text boundary."""
    starts = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.int64)]
    for offset in range(0, len(data) - width + 1, _SCAN_BYTES):
        run_starts, run_anchors = _find_anchor_runs(
            data[offset : offset + _SCAN_BYTES + width - 1], width
        )
        starts.append(run_starts + offset)
        anchors.append(run_anchors)
    starts = np.concatenate(starts)
    anchors = np.concatenate(anchors)
    boundaries = np.sort(np.concatenate([starts, text_offsets[:-1]]), kind="stable")
    row_idx = np.searchsorted(text_offsets[:-1], boundaries, side="right") - 1
    n_windows = (
        np.minimum(
            np.append(boundaries[1:], len(data)), text_offsets[row_idx + 1] - width + 1
        )
        - boundaries
    )
    non_empty = np.flatnonzero(n_windows > 0)
    anchors = anchors[np.searchsorted(starts, boundaries[non_empty], side="right") - 1]
    return _Stretches(
        anchors, row_idx[non_empty], boundaries[non_empty], n_windows[non_empty]
    )


def _concat_texts(rows: pa.RecordBatch) -> tuple[bytes, np.ndarray]:
    texts = utf8_texts(rows)
    return b"".join(texts), lengths_to_offsets([len(text) for text in texts])


def _emit_anchors(
    rows: pa.RecordBatch, width: int, shards: Shards
) -> Iterator[ShardMessage]:
    """Emit the distinct (anchor, document) pairs in a batch.

    The first pair for each anchor carries its count for the whole batch and is partitioned by anchor. The remaining
    pairs are already known to be shared, so they are partitioned by document key to avoid skew from hot anchors.
    """
    segments = _split_into_segments(*_concat_texts(rows), width)
    anchor_idx, anchors = pd.factorize(segments.anchor)
    pair_anchor_idx, pair_row_idx = np.divmod(
        pd.unique(anchor_idx * len(rows) + segments.row), len(rows)
    )
    keys = rows["key"].to_numpy()[pair_row_idx]
    counts = np.zeros(len(pair_anchor_idx), np.int64)
    counts[first_index_by_group(pair_anchor_idx)] = np.bincount(anchor_idx)
    shard_ids = shards.of(np.where(counts > 0, anchors[pair_anchor_idx], keys))
    return shards.address(
        "anchors",
        shard_ids,
        anchors[pair_anchor_idx],
        keys,
        counts,
        np.bincount(pair_anchor_idx)[pair_anchor_idx] > 1,
    )


def _find_shared_anchors(_: int, mail: MessagesByKind, crowd: int) -> pa.Table:
    anchors, keys, counts, is_shared = concat_payloads(mail["anchors"])
    anchor_idx, _ = pd.factorize(anchors)
    is_shared |= (np.bincount(anchor_idx) > 1)[anchor_idx]
    is_hot = (np.bincount(anchor_idx, counts) > crowd)[anchor_idx[is_shared]]
    return pa.table(
        {"key": keys[is_shared], "anchor": anchors[is_shared], "is_crowded": is_hot}
    )


def _extract_segment_bytes(data: bytes, segments: _Stretches, width: int) -> np.ndarray:
    """Return one row of bytes per segment, zero-padded to the maximum possible segment length."""
    max_length = 2 * width - _anchor_bytes(width)
    segment_bytes = sliding_window_view(
        np.frombuffer(data + bytes(max_length), np.uint8), max_length
    )[segments.start]
    return segment_bytes * (
        np.arange(max_length) < segments.n_windows[:, None] + width - 1
    )


def _deduplicate_segments(
    segment_bytes: np.ndarray, n_windows: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Group identical segments, returning each segment's group id and each group's minimum ``doc_id``.

    Group ids are assigned in order of first appearance.
    """
    dedup_keys = np.hstack(
        [segment_bytes, n_windows.astype("<u2")[:, None].view(np.uint8)]
    )
    values = pa.FixedSizeBinaryArray.from_buffers(
        pa.binary(dedup_keys.shape[1]),
        len(dedup_keys),
        [None, pa.py_buffer(dedup_keys)],
    )
    group_ids = values.dictionary_encode().indices.to_numpy()
    min_doc_ids = np.full(group_ids.max(initial=-1) + 1, _MAX_DOC_ID)
    np.minimum.at(min_doc_ids, group_ids, doc_ids)
    return group_ids, min_doc_ids


def _explode_windows(data: bytes, segments: _Stretches, width: int) -> _Stretches:
    """Return one segment per window, using the hash of the full window as its anchor."""
    starts = concat_ranges(segments.start, segments.n_windows)
    blocks = sliding_uint64(data)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in [*range(0, width - 8, 8), width - 8]:
        hashes = mix_hash64(hashes ^ blocks[starts + offset])
    row_idx = np.repeat(segments.row, segments.n_windows)
    return _Stretches(hashes.view(np.int64), row_idx, starts, np.ones_like(starts))


def _emit_segments(
    rows: pa.RecordBatch, width: int, shards: Shards
) -> Iterator[ShardMessage]:
    """Emit the segments with shared anchors, partitioned by anchor.

    Two steps limit skew from frequently repeated passages. Duplicates of an earlier document's segment in the same
    batch are emitted directly as matches, and segments with a hot anchor are partitioned window by window.
    """
    data, text_offsets = _concat_texts(rows)
    keys = rows["key"].to_numpy()
    doc_ids = rows["doc_id"].to_numpy()
    shared_anchors, hot_anchors = (
        rows[name].flatten().to_numpy() for name in ("shared", "crowded")
    )

    def split_duplicates(subset: _Stretches) -> tuple[_Stretches, _Stretches]:
        group_ids, min_doc_ids = _deduplicate_segments(
            _extract_segment_bytes(data, subset, width),
            subset.n_windows,
            doc_ids[subset.row],
        )
        is_duplicate = min_doc_ids[group_ids] < doc_ids[subset.row]
        return subset.take(~is_duplicate), subset.take(is_duplicate)

    def get_locations(subset: _Stretches) -> tuple[np.ndarray, ...]:
        return (
            keys[subset.row],
            subset.start - text_offsets[subset.row],
            subset.n_windows,
        )

    segments = _split_into_segments(data, text_offsets, width)
    segments = segments.take(pd.Index(segments.anchor).isin(shared_anchors))
    for offset in range(0, len(segments.row), _SEGMENT_BATCH_SIZE):
        candidates, duplicates = split_duplicates(
            segments.take(slice(offset, offset + _SEGMENT_BATCH_SIZE))
        )
        is_hot = pd.Index(candidates.anchor).isin(hot_anchors)
        windows, duplicate_windows = split_duplicates(
            _explode_windows(data, candidates.take(is_hot), width)
        )
        to_index = candidates.take(~is_hot).extended(windows)
        matched = duplicates.extended(duplicate_windows)
        chunk_ids, shard_ids = np.divmod(
            hash_to_bucket(to_index.anchor, shards.count * 2**16), shards.count
        )
        segment_bytes = _extract_segment_bytes(data, to_index, width)
        yield from shards.address(
            "stretches",
            shard_ids,
            chunk_ids,
            *get_locations(to_index),
            doc_ids[to_index.row],
            segment_bytes,
        )
        yield from shards.address(
            "marks",
            np.full(len(matched.row), shards.of(keys[:1])),
            *get_locations(matched),
        )


def _find_repeated_windows(
    segment_bytes: np.ndarray, n_windows: np.ndarray, doc_ids: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index the distinct segments and find runs of windows that also occur in an earlier document.

    Returns each run's segment index, start offset within that segment, and number of windows.
    """
    group_ids, min_doc_ids = _deduplicate_segments(segment_bytes, n_windows, doc_ids)
    unique_idx = first_index_by_group(group_ids)
    index = RunLengthIndex(
        segment_bytes[unique_idx], n_windows[unique_idx] + width - 1, width
    )
    segment_idx = lengths_to_segment_ids(n_windows)
    positions = concat_ranges(index.starts[group_ids], n_windows)
    is_duplicate = index.least_label(min_doc_ids)[positions] < doc_ids[segment_idx]
    run_starts, run_lengths = find_runs(segment_idx, is_duplicate)
    run_starts, run_lengths = (
        run_starts[is_duplicate[run_starts]],
        run_lengths[is_duplicate[run_starts]],
    )
    return (
        segment_idx[run_starts],
        run_starts - lengths_to_offsets(n_windows)[segment_idx[run_starts]],
        run_lengths,
    )


def _emit_matches(
    _: int, mail: MessagesByKind, width: int, shards: Shards
) -> Iterator[ShardMessage]:
    """Match a shard's segments in chunks, and emit the matches partitioned by document."""
    matches = [concat_payloads(mail["marks"])] if mail["marks"] else []
    if mail["stretches"]:
        chunk_ids, keys, starts, n_windows, doc_ids, segment_bytes = concat_payloads(
            mail["stretches"]
        )
        chunk_ids %= math.ceil(segment_bytes.size / _INDEX_BYTES)
        order = stable_argsort(chunk_ids)
        for chunk in np.split(order, find_runs(chunk_ids[order])[0][1:]):
            segment_idx, run_offsets, run_lengths = _find_repeated_windows(
                segment_bytes[chunk], n_windows[chunk], doc_ids[chunk], width
            )
            matches.append(
                [
                    keys[chunk[segment_idx]],
                    starts[chunk[segment_idx]] + run_offsets,
                    run_lengths,
                ]
            )
    keys, starts, n_windows = map(np.concatenate, zip(*matches, strict=True))
    return shards.address("marks", shards.of(keys), keys, starts, n_windows)


def _merge_match_spans(_: int, mail: MessagesByKind, width: int) -> pa.Table:
    """Merge each key's overlapping or adjacent matches into maximal (``start``, ``end``) byte spans."""
    keys, starts, n_windows = concat_payloads(mail["marks"])
    order = np.lexsort([starts, keys])
    # Each window is matched at most once, so sorting by start also sorts by end.
    keys, starts, ends = (
        keys[order],
        starts[order],
        (starts + n_windows + width - 1)[order],
    )
    is_span_start = run_start_mask(keys) | (starts > np.roll(ends, 1))
    keys = keys[is_span_start]
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]
    first_idx, counts = find_runs(keys)
    spans = pa.ListArray.from_arrays(
        lengths_to_offsets(counts),
        pa.StructArray.from_arrays([starts, ends], ["start", "end"]),
    )
    return pa.table({"key": keys[first_idx], "removed_spans": spans})


def _doc_id_or_max() -> Column:
    return coalesce(col("doc_id").cast("long"), lit(_MAX_DOC_ID)).alias("doc_id")


def _collect_shared_anchors(
    texts: DataFrame, width: int, shards: Shards, crowd: int
) -> DataFrame:
    """Collect each ``key``'s anchors that also occur in other texts (``shared``) and the hot ones (``crowded``).

    Keys with no shared anchors are omitted.
    """
    anchors = map_to_messages(
        texts.sortWithinPartitions("key"),
        partial(_emit_anchors, width=width, shards=shards),
    )
    shared_anchors = reduce_messages(
        anchors,
        partial(_find_shared_anchors, crowd=crowd),
        "key long, anchor long, is_crowded boolean",
    )
    shared_anchors = store(shared_anchors, "anchors")
    hot_anchors = store(
        shared_anchors.where("is_crowded")
        .select("anchor", col("anchor").alias("crowded"))
        .distinct(),
        "crowded",
    )
    by_key = lookup(shared_anchors, hot_anchors, "anchor").groupBy("key")
    agg_exprs = collect_list("anchor").alias("shared"), collect_list("crowded").alias(
        "crowded"
    )
    return store(by_key.agg(*agg_exprs, count("*").alias("n_shared")), "anchor-lists")


def _find_repeated_spans(
    corpus: Corpus, width: int, shard_bytes: int, crowd: int
) -> DataFrame:
    n_bytes = octet_length("text").cast("long").alias("n_bytes")
    digest = sha2("text", 256).alias("digest")
    digests = store(
        corpus.select(_doc_id_or_max(), n_bytes, digest, distinct=True).where(
            col("n_bytes") >= width
        ),
        "digests",
    )
    with_first_id = lookup(
        digests,
        digests.groupBy("digest").agg(F.min("doc_id").alias("first_id")),
        "digest",
    )
    full_span = array(
        struct(lit(0).cast("long").alias("start"), col("n_bytes").alias("end"))
    )
    duplicates = store(
        with_first_id.where(col("first_id") < col("doc_id")).select(
            "key", full_span.alias("spans")
        ),
        "copies",
    )

    texts = corpus.select(_doc_id_or_max(), "text", distinct=True)
    anchor_shards = Shards.holding(total(digests, "n_bytes"), shard_bytes)
    anchors = _collect_shared_anchors(
        texts.join(duplicates, "key", "left_anti"), width, anchor_shards, crowd
    )
    texts = texts.join(anchors, "key").sortWithinPartitions("key")
    n_segments = total(anchors, "n_shared")
    index_shards, document_shards = (
        Shards.holding(n_segments * size, shard_bytes) for size in (2 * width, 8)
    )
    segments = map_to_messages(
        texts, partial(_emit_segments, width=width, shards=index_shards)
    )
    matches = transform_messages(
        segments, partial(_emit_matches, width=width, shards=document_shards)
    )
    spans_schema = "key long, removed_spans array<struct<start long, end long>>"
    return store(
        reduce_messages(
            matches, partial(_merge_match_spans, width=width), spans_schema
        ),
        "spans",
    ).union(duplicates)


def _remove_spans(data: Column, spans: Column) -> Column:
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], octet_length(data))
    retained_parts = zip_with(
        starts,
        ends,
        lambda start, end: substr(data, start + 1, end - start).cast("string"),
    )
    return array_join(retained_parts, "").cast("binary")


def remove_repeated_passages(
    documents: DataFrame,
    min_bytes: int = 50,
    shard_bytes: int = 12 * 2**20,
    crowd: int = 4096,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that also occurs in a document with a smaller ``doc_id``.

    Matches are computed on the original input, may overlap, and never cross document boundaries. The result is exact
    regardless of ``shard_bytes`` and ``crowd``, the occurrence count above which an anchor is split across shards.

    Adds ``n_bytes``, ``removed_spans`` (maximal, as byte offsets ``start`` and ``end``) and ``kept_bytes``, replacing
    existing columns with these names. ``text`` is set to the remaining bytes, with U+FFFD where a span splits a character.

    A null text is treated as empty and stays null. Rows with the same ``doc_id``, such as duplicate rows, are not
    deduplicated against each other, and a null ``doc_id`` sorts last. No rows are dropped; empty input gives empty output.
    """
    if not 16 <= min_bytes <= 10_000:
        raise ValueError("min_bytes must lie between 16 and 10,000")
    corpus = Corpus(documents)
    with_spans = corpus.attach(
        _find_repeated_spans(corpus, min_bytes, shard_bytes, crowd)
    )
    # Use transform to bind the bytes to a lambda variable; otherwise they would be copied for every span.
    retained_bytes = transform(
        array(text_or_empty().cast("binary")),
        lambda data: _remove_spans(data, col("removed_spans")),
    )
    return (
        with_spans.withColumn("n_bytes", octet_length(text_or_empty()).cast("long"))
        .withColumn("removed_spans", coalesce("removed_spans", array()))
        .withColumn("kept_bytes", retained_bytes[0])
        .withColumn(
            "text",
            when(
                col("text").isNotNull(),
                make_valid_utf8(col("kept_bytes").cast("string")),
            ),
        )
    )
