"""Vectorized 64-bit hashing of words and word n-grams for batches of texts."""

import numpy as np
import xxhash

from orderloom.llm.arrays import (
    sliding_uint64,
    lengths_to_offsets,
    concat_ranges,
    mix_hash64,
)

_LOW_BYTES = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Split texts on ASCII whitespace and return all word hashes in order, plus the word count of each text."""
    joined = b" ".join([b"", *texts, b""])
    data = np.frombuffer(joined, np.uint8)
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
    starts = boundaries[0::2].copy()
    lengths = boundaries[1::2] - boundaries[0::2]

    chunks = sliding_uint64(joined)
    hashes = mix_hash64(
        chunks[starts] & _LOW_BYTES[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        pending_idx = np.flatnonzero(lengths > offset)
        next_chunks = (
            chunks[starts[pending_idx] + offset]
            & _LOW_BYTES[np.minimum(lengths[pending_idx] - offset, 8)]
        )
        hashes[pending_idx] = mix_hash64(hashes[pending_idx]) ^ next_chunks
    for word_idx in np.flatnonzero(lengths > _LONG_WORD_BYTES):
        hashes[word_idx] = xxhash.xxh3_64_intdigest(
            joined[starts[word_idx] : starts[word_idx] + lengths[word_idx]]
        )

    text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
    return hashes, np.diff(np.searchsorted(starts, text_starts))


def window_hashes(
    hashes: np.ndarray, n_words: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and start index of every n-gram of ``width`` words. N-grams never cross text boundaries."""
    n_windows = max(len(hashes) - width + 1, 0)
    ngram_hashes = hashes[:n_windows]
    for shift in range(1, width):
        ngram_hashes = mix_hash64(ngram_hashes) + hashes[shift : shift + n_windows]
    start_indices = concat_ranges(
        lengths_to_offsets(n_words)[:-1], np.maximum(n_words - width + 1, 0)
    )
    return ngram_hashes[start_indices], start_indices
