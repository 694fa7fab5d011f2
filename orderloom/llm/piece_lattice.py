"""Subword segmentation lattice with a forward Viterbi pass and a backward A* search."""

import itertools
from collections.abc import Iterator
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import pandas as pd

from orderloom.llm.arrays import lengths_to_offsets, find_runs, stable_argsort

# Sentinel second-best loss for a word that has only one segmentation.
NO_ALTERNATIVE = 2**62
# Process words in chunks small enough for their arrays to fit in the CPU cache.
_CHUNK_BYTES = 2**15


class PieceTrie(NamedTuple):
    """A byte trie. ``arcs[child]`` is ``256 * parent + byte``, and the root node is -1."""

    arcs: pd.Index
    node_pieces: np.ndarray
    byte_pieces: np.ndarray
    scores: np.ndarray

    @classmethod
    def build(
        cls, pieces: dict[bytes, int], byte_pieces: list[int], scores: np.ndarray
    ) -> "PieceTrie":
        """Build a trie from a piece-to-id mapping, the byte fallback ids and each id's integer score."""
        prefixes = dict.fromkeys(
            piece[: length + 1] for piece in pieces for length in range(len(piece))
        )
        nodes = {prefix: node_id for node_id, prefix in enumerate(prefixes)}
        arcs = pd.Index(
            [256 * nodes.get(prefix[:-1], -1) + prefix[-1] for prefix in nodes]
        )
        return cls(
            arcs,
            np.array([pieces.get(prefix, -1) for prefix in nodes]),
            np.array(byte_pieces),
            scores,
        )

    def edges(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and id of every piece within a word. Unknown characters fall back to bytes."""
        word_ends = np.repeat(bounds[1:], np.diff(bounds))
        char_starts = np.flatnonzero(data & 0xC0 != 0x80)
        char_ends = np.append(char_starts[1:], len(data))
        active = np.arange(len(char_starts))
        nodes = np.full(len(char_starts), -1)
        is_piece = np.zeros(len(char_starts), bool)
        matches = []
        for length in itertools.count(1):
            starts = char_starts[active]
            nodes = self.arcs.get_indexer(256 * nodes + data[starts + length - 1])
            hits = np.flatnonzero((nodes >= 0) & (self.node_pieces[nodes] >= 0))
            matches.append(
                (starts[hits], starts[hits] + length, self.node_pieces[nodes[hits]])
            )
            is_piece[active[hits]] |= char_ends[active[hits]] == starts[hits] + length
            extendable = np.flatnonzero(
                (nodes >= 0) & (starts + length < word_ends[starts])
            )
            active = active[extendable]
            nodes = nodes[extendable]
            if not len(active):
                break
        unknown = np.flatnonzero(
            np.repeat(~is_piece, np.diff(char_starts, append=len(data)))
        )
        matches.append((unknown, unknown + 1, self.byte_pieces[data[unknown]]))
        return tuple(map(np.concatenate, zip(*matches, strict=True)))


class _ViterbiResult(NamedTuple):
    """Edges sorted by end offset, edge counts per end offset, and each word's best ids and second-best loss."""

    losses: np.ndarray
    lengths: np.ndarray
    pieces: np.ndarray
    n_edges: np.ndarray
    best_ids: np.ndarray
    n_best_ids: np.ndarray
    next_loss: np.ndarray


def _compute_edge_losses(
    sources: np.ndarray,
    ends: np.ndarray,
    scores: np.ndarray,
    depths: np.ndarray,
    size: int,
) -> np.ndarray:
    """Compute edge losses with a forward Viterbi pass, batched by end depth. Each segment starts at source 0."""
    best_scores = np.full(size, -NO_ALTERNATIVE)
    best_scores[0] = 0
    order = stable_argsort(depths)
    for edges in np.split(order, find_runs(depths[order])[0][1:]):
        np.maximum.at(
            best_scores, ends[edges], best_scores[sources[edges]] + scores[edges]
        )
    return best_scores[ends] - best_scores[sources] - scores


def _run_viterbi(
    trie: PieceTrie, data: np.ndarray, bounds: np.ndarray
) -> _ViterbiResult:
    starts, ends, pieces = trie.edges(data, bounds)
    order, size = stable_argsort(ends), len(data) + 1
    starts = starts[order]
    ends = ends[order]
    pieces = pieces[order].astype(np.int32)
    n_edges = np.bincount(ends, minlength=size)

    # Every path visits the cut points (positions no edge spans), so the segments between them are solved in parallel.
    is_cut_point = (np.bincount(starts + 1, minlength=size) - n_edges).cumsum() == 0
    cut_points = np.flatnonzero(is_cut_point)
    depths = np.arange(1, size) - np.repeat(cut_points[:-1], np.diff(cut_points))
    sources = np.where(is_cut_point[starts], 0, starts)
    losses = _compute_edge_losses(
        sources, ends, trie.scores[pieces], depths[ends - 1], size
    )

    backpointers = np.zeros(size, np.int64)
    is_on_path = np.zeros(size, bool)
    best_edges = np.flatnonzero(losses == 0)
    np.maximum.at(backpointers, ends[best_edges], best_edges)
    positions = cut_points[1:]
    while len(positions):
        is_on_path[positions] = True
        positions = sources[backpointers[positions]]
        positions = positions[positions > 0]
    path = backpointers[is_on_path]

    alternative_losses = np.where(is_on_path[ends], losses, NO_ALTERNATIVE)
    alternative_losses[path] = NO_ALTERNATIVE
    next_loss = np.minimum.reduceat(alternative_losses, n_edges.cumsum()[bounds[:-1]])
    lengths = (ends - starts).astype(np.int16)
    n_best_ids = np.diff(is_on_path.cumsum()[bounds])
    return _ViterbiResult(
        losses,
        lengths,
        pieces,
        n_edges[1:].astype(np.int16),
        pieces[path],
        n_best_ids,
        next_loss,
    )


class Lattice:
    """Segmentation lattice for a batch of words, where word i is ``data[bounds[i]:bounds[i + 1]]``.

    The forward pass computes the best score at every position. An edge's *loss* is the best score at its end minus
    the best score reachable there via that edge, so a path's score is the optimal score minus its total edge loss.

    ``best_ids[best_bounds[i]:best_bounds[i + 1]]`` is word i's best path, with ties broken by the longest last
    piece. ``next_loss[i]`` is the loss of its second-best path.
    """

    def __init__(self, trie: PieceTrie, data: np.ndarray, bounds: np.ndarray):
        chunk_bounds = [
            0,
            *find_runs(bounds[:-1] // _CHUNK_BYTES)[0][1:],
            len(bounds) - 1,
        ]
        chunk_results = [
            _run_viterbi(
                trie,
                data[bounds[start] : bounds[stop]],
                bounds[start : stop + 1] - bounds[start],
            )
            for start, stop in itertools.pairwise(chunk_bounds)
        ]
        self._solved = _ViterbiResult(
            *map(np.concatenate, zip(*chunk_results, strict=True))
        )
        self._bounds, self._edges_into, self._listed_edges = (
            bounds,
            lengths_to_offsets(self._solved.n_edges),
            {},
        )
        self.best_ids, self.best_bounds = self._solved.best_ids, lengths_to_offsets(
            self._solved.n_best_ids
        )
        self.next_loss = self._solved.next_loss

    def _edges(self, end: int) -> list[tuple[int, int, int]]:
        if end not in self._listed_edges:
            incoming = slice(self._edges_into[end - 1], self._edges_into[end])
            result = self._solved
            columns = [
                column[incoming].tolist()
                for column in (result.losses, result.lengths, result.pieces)
            ]
            self._listed_edges[end] = list(zip(*columns, strict=True))
        return self._listed_edges[end]

    def paths(self, words: np.ndarray) -> Iterator[tuple[int, list[list[int]]]]:
        """Yield all paths through a non-empty word sequence, best first, as (loss, piece ids per word).

        The search runs backwards. Ordering by loss is equivalent to A* with the forward scores as the heuristic.
        The heuristic is exact, so only hypotheses on the next path are expanded.
        """
        starts = self._bounds[words].tolist()
        ends = self._bounds[words + 1].tolist()
        # Break ties in LIFO order so that one path is completed before another is started.
        tie_breaker = itertools.count(0, -1)
        heap = [(0, next(tie_breaker), len(words) - 1, ends[-1], None)]
        while heap:
            loss, _, word, position, tail = heappop(heap)
            if position == starts[word]:
                word, position = word - 1, ends[word - 1]
            if word >= 0:
                for edge_loss, length, piece in self._edges(position):
                    heappush(
                        heap,
                        (
                            loss + edge_loss,
                            next(tie_breaker),
                            word,
                            position - length,
                            (word, piece, tail),
                        ),
                    )
                continue
            path = [[] for _ in starts]
            while tail:
                word, piece, tail = tail
                path[word].append(piece)
            yield loss, path
