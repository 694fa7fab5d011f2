"""Encode documents as their N-best SentencePiece token id sequences, and decode token ids to text."""

import itertools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    get,
    make_valid_utf8,
    reverse,
    size,
)
from sentencepiece import SentencePieceProcessor

from orderloom.llm.arrays import lengths_to_offsets, concat_ranges
from orderloom.llm.corpus import add_computed_columns, utf8_texts
from orderloom.llm.piece_lattice import NO_ALTERNATIVE, Lattice, PieceTrie

_DEFAULT_MODEL = "piece_bpe_32k.model"
_SPACE_MARK = "▁"
# Scores are summed in fixed point with this resolution, so that equally scored paths tie exactly.
_SCORE_UNIT = 2.0**-24
# Limit the text per batch, because a lattice uses about 60 times the memory of its input.
_LATTICE_TEXT_BYTES = 2**19

_EDIT_TYPE = pa.struct(
    {"start": pa.int32(), "removed": pa.int32(), "ids": pa.list_(pa.int32())}
)
_ALTERNATIVES_TYPE = pa.list_(
    pa.struct({"score": pa.float64(), "edits": pa.list_(_EDIT_TYPE)})
)
_ENCODING_SCHEMA = (
    "piece_ids array<int>, score double, "
    "alternatives array<struct<score double, edits array<struct<start int, removed int, ids array<int>>>>>, "
    "round_trip boolean"
)


def _log_probabilities(model: SentencePieceProcessor) -> np.ndarray:
    """Return the log probability of each piece.

    Unigram scores are used directly. BPE models store integer merge ranks instead, so their probabilities are
    estimated from the piece ids with Zipf's law. Byte fallback pieces get the minimum score.
    """
    scores = np.array([model.get_score(piece_id) for piece_id in range(len(model))])
    if (scores == scores.round()).all():
        zipf_weights = 1 / np.arange(1, len(model) + 1)
        scores = np.log(zipf_weights / zipf_weights.sum())
    return np.where(
        [model.is_byte(piece_id) for piece_id in range(len(model))],
        scores.min(),
        scores,
    )


def _get_bytes_and_offsets(
    values: pa.LargeBinaryArray,
) -> tuple[np.ndarray, np.ndarray]:
    offsets = lengths_to_offsets(pc.binary_length(values).to_numpy())
    return np.frombuffer(values.buffers()[2] or b"", np.uint8, offsets[-1]), offsets


def _iter_alternative_paths(
    lattice: Lattice,
    word_ids: np.ndarray,
    token_offsets: np.ndarray,
    best_score: int,
    limit: int,
) -> Iterator[dict]:
    """Yield up to ``limit`` next-best paths for a text, as edits to its best path.

    ``token_offsets`` gives the start of each word in the best path. These alternatives can differ from that path only
    in the ``limit`` words with the smallest score loss, so the search skips all other words.
    """
    losses = lattice.next_loss[word_ids]
    candidates = np.sort(np.argsort(losses, kind="stable")[:limit])
    candidates = candidates[losses[candidates] < NO_ALTERNATIVE]
    if not len(candidates):
        return
    (_, best_path), *alternatives = itertools.islice(
        lattice.paths(word_ids[candidates]), limit + 1
    )
    starts = (token_offsets[candidates] - token_offsets[0]).tolist()
    for loss, path in alternatives:
        edits = [
            (start, len(old), new)
            for start, old, new in zip(starts, best_path, path, strict=True)
            if old != new
        ]
        yield {"score": (best_score - loss) * _SCORE_UNIT, "edits": edits}


class PieceCodec:
    """Encoder and decoder for a SentencePiece model with byte fallback.

    ``model_file`` defaults to the model in ``$TOKENIZER_DIR``. Only its pieces and their scores are used. Each text is
    segmented into the piece sequence with the highest sum of ``log_probabilities``; for a BPE model this can differ
    from applying its merges. Texts get the usual leading space and are not normalised, so decoding is lossless.
    """

    def __init__(self, model_file: str | None = None):
        model_file = model_file or os.path.join(
            os.environ["TOKENIZER_DIR"], _DEFAULT_MODEL
        )
        model = SentencePieceProcessor(model_file=model_file)
        byte_piece_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        special_piece_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        piece_to_id = {
            model.id_to_piece(piece_id).replace(_SPACE_MARK, " ").encode(): piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_piece_checks)
        }
        if not all(map(model.is_byte, byte_piece_ids)) or any(
            b" " in piece.lstrip(b" ") for piece in piece_to_id
        ):
            raise ValueError(
                "The model needs byte fallback, and pieces that do not span words"
            )
        self.log_probabilities = _log_probabilities(model)
        scores = np.rint(self.log_probabilities / _SCORE_UNIT).astype(np.int64)
        self._trie = PieceTrie.build(piece_to_id, byte_piece_ids, scores)
        id_to_piece = {piece_id: piece for piece, piece_id in piece_to_id.items()}
        id_to_piece |= {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_piece_ids)
        }
        self._spellings = pa.array(
            [id_to_piece.get(piece_id, b"") for piece_id in range(len(model))],
            pa.binary(),
        )

    def encode(self, documents: DataFrame, n_best: int = 4) -> DataFrame:
        """Add each text's best ``piece_ids``, their ``score``, and up to ``n_best`` - 1 ``alternatives``.

        Alternatives are sorted by descending score, with ties broken deterministically. Each has a ``score`` and a
        list of ``edits`` to the best ids, which ``nth_best`` applies. ``round_trip`` indicates whether decoding the ids
        reproduces the text. No shuffle is required.

        A null or empty text has no ids and a score of 0. Encoding depends only on the text, so duplicate rows get the
        same result. Empty input gives empty output. Existing columns with these names are replaced.
        """
        if n_best < 1:
            raise ValueError("n_best must be positive")
        return add_computed_columns(
            documents,
            lambda batch: self._encode(utf8_texts(batch), n_best),
            _ENCODING_SCHEMA,
            slice_bytes=_LATTICE_TEXT_BYTES,
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode each row's ``piece_ids`` into the ``text`` column.

        A null list decodes to null. Null, control and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
        """
        decoded = add_computed_columns(
            encoded,
            lambda batch: [self._decode(batch["piece_ids"])],
            "text binary",
            "piece_ids",
        )
        return decoded.withColumn("text", make_valid_utf8(col("text").cast("string")))

    def _encode(self, texts: list[bytes], n_best: int) -> list[pa.Array]:
        data, text_offsets = _get_bytes_and_offsets(
            pa.array([text and b" " + text for text in texts], pa.large_binary())
        )
        is_word_start = np.append(data == 0x20, True)
        is_word_start[1:] &= data != 0x20
        is_word_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(word_offsets) - 1, buffers
        ).dictionary_encode()
        lattice = Lattice(self._trie, *_get_bytes_and_offsets(words.dictionary))
        word_ids = words.indices.to_numpy()

        n_tokens = np.diff(lattice.best_bounds)[word_ids]
        ids = lattice.best_ids[concat_ranges(lattice.best_bounds[word_ids], n_tokens)]
        token_offsets = lengths_to_offsets(n_tokens)
        first_word_idx = np.searchsorted(word_offsets, text_offsets)
        piece_ids = pa.ListArray.from_arrays(token_offsets[first_word_idx], ids)
        scores = np.diff(
            lengths_to_offsets(self._trie.scores[ids])[token_offsets[first_word_idx]]
        )
        alternatives = [
            list(
                _iter_alternative_paths(
                    lattice,
                    word_ids[start:end],
                    token_offsets[start:end],
                    score,
                    n_best - 1,
                )
            )
            for (start, end), score in zip(
                itertools.pairwise(first_word_idx), scores.tolist(), strict=True
            )
        ]
        round_trip = pc.equal(self._decode(piece_ids), pa.array(texts, pa.binary()))
        return [
            piece_ids,
            pa.array(scores * _SCORE_UNIT),
            pa.array(alternatives, _ALTERNATIVES_TYPE),
            round_trip,
        ]

    def _decode(self, piece_ids: pa.ListArray) -> pa.Array:
        ids = piece_ids.flatten().fill_null(-1).to_numpy()
        pieces = self._spellings.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._spellings)))
        ).fill_null(b"")
        offsets = lengths_to_offsets(
            pc.list_value_length(piece_ids).fill_null(0).to_numpy()
        )
        texts = pc.binary_join(
            pa.ListArray.from_arrays(offsets, pieces, mask=piece_ids.is_null()), b""
        )
        return pa.array(
            [text and text.removeprefix(b" ") for text in texts.to_pylist()],
            pa.binary(),
        )


def nth_best(rank: int) -> Column:
    """Return the piece ids of an encoded row's segmentation at ``rank`` (0 is the best), or null if there is none."""
    if rank == 0:
        return col("piece_ids")

    def apply_edit(ids: Column, edit: Column) -> Column:
        suffix = F.slice(ids, edit["start"] + edit["removed"] + 1, size(ids))
        return concat(F.slice(ids, 1, edit["start"]), edit["ids"], suffix)

    return aggregate(
        reverse(get("alternatives", rank - 1)["edits"]), col("piece_ids"), apply_edit
    )
