"""NumPy idioms that the tasks share: hashing, sorting into runs and ragged ranges."""

import numpy as np

_SHIFT = np.uint64(32)
# The two odd multipliers of the SplitMix64 generator.
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Map integers one to one onto evenly spread 64-bit values."""
    mixed = values.astype(np.uint64)
    mixed += _MULTIPLIERS[0]
    for multiplier in _MULTIPLIERS:
        mixed ^= mixed >> _SHIFT
        mixed *= multiplier
    mixed ^= mixed >> _SHIFT
    return mixed


def hash_to_bucket(values: np.ndarray, buckets: int | np.ndarray) -> np.ndarray:
    """Spread integers evenly over the numbers below ``buckets``."""
    return (mix_hash64(values) >> np.uint64(1)).view(np.int64) % buckets


def sliding_uint64(data: bytes) -> np.ndarray:
    """For each position in ``data`` and for its end, the next eight bytes as a little-endian integer."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """The indices that sort non-negative integers, with ties in their given order."""
    key_bits = int(keys.max(initial=0)).bit_length()
    index_bits = len(keys).bit_length()
    if key_bits <= 8:
        return np.argsort(keys.astype(np.uint8), kind="stable")
    if key_bits + index_bits > 64:
        return np.argsort(keys, kind="stable")
    # Sorting keys that carry their index is several times faster than an indirect sort.
    tagged = keys.astype(np.uint64) << np.uint64(index_bits)
    tagged |= np.arange(len(keys), dtype=np.uint64)
    tagged.sort()
    tagged &= np.uint64(2**index_bits - 1)
    return tagged.view(np.int64)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it."""
    heads = np.zeros(len(columns[0]), bool)
    heads[:1] = True
    for column in columns:
        heads[1:] |= column[1:] != column[:-1]
    return heads


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and the length of each run of equal rows."""
    starts = np.flatnonzero(run_start_mask(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Where consecutive pieces of these lengths start, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The concatenation of ``range(start, start + length)`` for each pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of consecutive pieces of these lengths, the number of its piece."""
    return np.repeat(np.arange(len(lengths)), lengths)


def sum_by_group(groups: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """The exact sum of integer ``values`` for each of the groups numbered below ``size``."""
    sums = np.zeros(size, np.int64)
    np.add.at(sums, groups, values.astype(np.int64, copy=False))
    return sums


def first_index_by_group(groups: np.ndarray) -> np.ndarray:
    """The index of each group's first row, for groups that are numbered in order of appearance."""
    return np.flatnonzero(run_start_mask(np.maximum.accumulate(groups)))
