"""A run-length Burrows-Wheeler transform (BWT) index over short strings, with suffix array samples at run ends.

The layout follows Gagie, Navarro and Prezza, "Optimal-Time Text Indexing in BWT-runs Bounded Space" (2018), and the
matching follows Boucher et al., "PHONI: Streamed Matching Statistics with Multi-Genome References" (2021).
"""

from collections.abc import Iterator

import numpy as np

from orderloom.llm.arrays import (
    sliding_uint64,
    lengths_to_offsets,
    run_start_mask,
    find_runs,
    stable_argsort,
)


def _build_suffix_array(symbols: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. Each suffix is limited to its ``bytes_left``, and the sort is stable."""
    max_length = int(bytes_left.max())
    free_bits = 63 - len(symbols).bit_length()
    ranks, depth = symbols.astype(np.int64), 1
    while True:
        rank_bits = max(int(ranks.max()).bit_length(), 1)
        ranks_per_key = max(free_bits // rank_bits, 2)
        keys = ranks
        for offset in range(depth, min(ranks_per_key * depth, max_length), depth):
            keys = keys << rank_bits
            keys[:-offset] |= ranks[offset:] * (bytes_left[:-offset] > offset)
        order = stable_argsort(keys)
        depth = depth * ranks_per_key
        if depth >= max_length:
            return order
        ranks[order] = np.cumsum(run_start_mask(keys[order])) - 1


def _count_equal_low_bytes(diff_bits: np.ndarray) -> np.ndarray:
    return (np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3).astype(
        np.int16
    )


class RunLengthIndex:
    """An index over the first ``lengths[i]`` bytes of each row of ``strings``, a matrix with at least one row.

    Positions are offsets into the concatenated strings, each followed by a terminator; string i begins at
    ``starts[i]``. In addition to the text, the index stores three values per BWT run: its first row, that row's
    LF mapping (one position earlier in the text), and the suffix array sample at the end of the run that maps to the
    immediately preceding rows.

    Only matches of at least ``width`` bytes are needed, and every string must be at least that long. Matching
    therefore starts from one extra sample per string, ``width`` bytes before its end.
    """

    def __init__(self, strings: np.ndarray, lengths: np.ndarray, width: int = 1):
        padded = np.pad(strings, ((0, 0), (0, 1)))
        text = padded[np.arange(padded.shape[1]) <= lengths[:, None]]
        self.starts = lengths_to_offsets(lengths + 1)[:-1]
        self._lengths = lengths
        self._width = width
        self.size = len(text)
        self._eights = sliding_uint64(text.tobytes()).copy()

        terminators = self.starts + lengths
        symbols = text.astype(np.int16) + 1
        ends = np.repeat(terminators, lengths + 1)
        symbols[terminators] = 0
        self._bytes_left = (ends - np.arange(self.size)).astype(np.int16)
        suffix_array = _build_suffix_array(symbols, self._bytes_left)
        bwt = symbols[suffix_array - 1]

        self.run_rows, run_lengths = find_runs(bwt)
        by_symbol = np.argsort(bwt[self.run_rows], kind="stable")
        # Terminators sort by position, so the rows of the smallest byte follow the row of the final terminator.
        end_samples = np.where(
            bwt[self.run_rows] > 0,
            suffix_array[self.run_rows + run_lengths - 1],
            self.size,
        )
        self._run_targets, self._samples_above = np.empty_like(
            self.run_rows
        ), np.empty_like(self.run_rows)
        self._run_targets[by_symbol] = lengths_to_offsets(run_lengths[by_symbol])[:-1]
        self._samples_above[by_symbol] = np.roll(end_samples[by_symbol], 1)

        rows = np.flatnonzero(self._bytes_left[suffix_array] == width)
        longest_first = rows[np.argsort(suffix_array[rows])][
            np.argsort(-lengths, kind="stable")
        ]
        self._entries = (
            longest_first,
            suffix_array[longest_first],
            suffix_array[longest_first - 1],
        )

    def _common_lengths(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix length, in bytes, for each pair of positions."""
        limits = np.minimum(self._bytes_left[left], self._bytes_left[right])
        lengths = _count_equal_low_bytes(self._eights[left] ^ self._eights[right])
        # Nearly all pairs differ within eight bytes. Compare the rest in full in a single vectorized step.
        if len(long_matches := np.flatnonzero((lengths == 8) & (limits > 8))):
            offsets = np.arange(8, limits[long_matches].max(), 8)
            blocks = [
                self._eights.take(side[long_matches, None] + offsets, mode="clip")
                for side in (left, right)
            ]
            n_equal = _count_equal_low_bytes(blocks[0] ^ blocks[1])
            lengths[long_matches] = np.where(
                n_equal < 8, offsets + n_equal, offsets[-1] + 8
            ).min(axis=1)
        return np.minimum(lengths, limits)

    def matching_statistics(
        self,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Scan all strings backwards, yielding arrays of positions, match sources and match lengths at each step.

        A position's source is the start of its longest match among the suffixes that sort before it. Searching only
        in that direction excludes self-matches and links all occurrences of a substring into a chain. Within a run,
        the previous match extends by one byte. At a run head, the match is recomputed from a suffix array sample.
        """
        rows, positions, sources = self._entries
        lengths = self._common_lengths(positions, sources)
        yield positions, sources, lengths
        for n_active in (
            len(rows) - np.cumsum(np.bincount(self._lengths - self._width))[:-1]
        ):
            rows = rows[:n_active]
            run_idx = np.searchsorted(self.run_rows, rows, side="right") - 1
            run_offsets = rows - self.run_rows[run_idx]
            rows = self._run_targets[run_idx] + run_offsets
            positions = positions[:n_active] - 1
            sources = sources[:n_active] - 1
            lengths = lengths[:n_active] + 1
            run_heads = np.flatnonzero(run_offsets == 0)
            sources[run_heads] = self._samples_above[run_idx[run_heads]] - 1
            lengths[run_heads] = self._common_lengths(
                positions[run_heads], sources[run_heads]
            )
            yield positions, sources, lengths

    def least_label(self, labels: np.ndarray) -> np.ndarray:
        """For each position, return the minimum label among strings containing the ``width`` bytes starting there."""
        roots = np.arange(self.size)
        for positions, sources, lengths in self.matching_statistics():
            is_match = lengths >= self._width
            roots[positions[is_match]] = sources[is_match]
        matched = np.flatnonzero(roots != np.arange(self.size))
        while not np.array_equal(next_roots := roots[roots[matched]], roots[matched]):
            roots[matched] = next_roots
        min_labels = np.repeat(labels, self._lengths + 1)
        np.minimum.at(min_labels, roots[matched], min_labels[matched])
        return min_labels[roots]
