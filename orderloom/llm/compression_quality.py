"""Text quality filters based on word statistics and the Zstandard compression ratios expected of prose."""

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    inline,
    lit,
    log,
    octet_length,
    struct,
    when,
    xxhash64,
)

from orderloom.llm.arrays import lengths_to_segment_ids, mix_hash64
from orderloom.llm.corpus import add_computed_columns, utf8_texts
from orderloom.llm.words import window_hashes, word_hashes

_SYMBOLS = b"#*$%&|<>"
# Whitespace and UTF-8 continuation bytes.
_NOT_WORD_CHARACTERS = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
_REPEAT_WINDOW = 3

# Each length class spans a factor of sqrt(2). These are their midpoints, up to the 2 GB text size limit.
_LENGTH_CLASS_FACTOR = 2**0.5
_LENGTH_CLASS_BYTES = _LENGTH_CLASS_FACTOR ** (np.arange(63) + 0.5)
# Chunks have a fixed size and get their own length class.
_CHUNK_CLASS = -1
# Bins per unit of compression ratio. Binning keeps the histogram from growing with the corpus.
_RATIO_BINS = 1024
# Converts a median absolute deviation (MAD) to the standard deviation of a normal distribution.
_MAD_SCALE = 1.4826

_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, compression_ratio double, "
    "lowest_ratio double, highest_ratio double, repetitive_chunk_share double, incompressible_chunk_share double"
)


@dataclass(frozen=True)
class CompressionBands:
    """Allowed ranges for a text's compression ratio (compressed bytes / original bytes).

    ``limits`` holds (size in bytes, min ratio, max ratio) tuples by ascending size. Short texts compress worse, so both
    bounds decrease with size. They are interpolated on a log scale and clamped outside the listed sizes. The
    defaults are loose outer bounds that ``fit_bands`` narrows for a corpus. They allow prose in one- to
    three-byte scripts and exclude Base64, whose ratio is above 0.75.

    A normal overall ratio can mask low-quality sections of a long text, so texts are also split into chunks of
    ``chunk_bytes``, with the last chunk aligned to the end of the text. At most ``max_chunk_share`` of the chunks may
    fall outside ``chunk_limits``, which defaults to the band for that size.
    """

    limits: tuple[tuple[float, float, float], ...] = (
        (128, 0.45, 1.10),
        (256, 0.40, 0.92),
        (1024, 0.32, 0.76),
        (4096, 0.26, 0.70),
        (65536, 0.18, 0.65),
    )
    chunk_bytes: int = 1024
    max_chunk_share: float = 0.3
    level: int = 3
    chunk_limits: tuple[float, float] | None = None

    def band(self, size: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum ratio for texts of ``size`` bytes."""
        sizes, min_ratios, max_ratios = zip(*self.limits, strict=True)
        log_size = np.log(np.maximum(size, 1))
        return np.interp(log_size, np.log(sizes), min_ratios), np.interp(
            log_size, np.log(sizes), max_ratios
        )

    def chunk_band(self) -> tuple[float, float]:
        """Return the minimum and maximum ratio for a chunk."""
        return self.chunk_limits or tuple(map(float, self.band(self.chunk_bytes)))


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def _compute_word_metrics(texts: list[bytes]) -> list[pa.Array]:
    hashes, n_words = word_hashes(texts)
    text_ids = lengths_to_segment_ids(n_words)
    ngram_hashes, starts = window_hashes(hashes, n_words, _REPEAT_WINDOW)
    repeat_starts = starts[
        pd.Index(ngram_hashes + mix_hash64(text_ids[starts])).duplicated(keep=False)
    ]
    is_repeated = np.zeros(len(hashes), bool)
    for offset in range(_REPEAT_WINDOW):
        is_repeated[repeat_starts + offset] = True
    metrics = [
        n_words,
        [len(text.translate(None, _NOT_WORD_CHARACTERS)) for text in texts],
        [len(text) - len(text.translate(None, _SYMBOLS)) for text in texts],
        [_count_duplicate_lines(text) for text in texts],
        np.bincount(text_ids[is_repeated], minlength=len(texts)),
    ]
    return [pa.array(metric, pa.int64()) for metric in metrics]


def _split_into_chunks(text: bytes, size: int) -> list[bytes]:
    starts = (
        [*range(0, len(text) - size, size), len(text) - size]
        if len(text) >= size
        else []
    )
    return [text[start : start + size] for start in starts]


def _compute_compression_metrics(
    texts: list[bytes], bands: CompressionBands
) -> list[pa.Array]:
    compress = zstandard.ZstdCompressor(
        level=bands.level, write_content_size=False
    ).compress
    chunk_bytes = bands.chunk_bytes
    min_bytes, max_bytes = (ratio * chunk_bytes for ratio in bands.chunk_band())
    ratios = []
    repetitive_shares = []
    incompressible_shares = []
    for text in texts:
        sizes = [
            len(compress(chunk)) for chunk in _split_into_chunks(text, chunk_bytes)
        ]
        ratios.append(len(compress(text)) / len(text) if text else None)
        repetitive_shares.append(
            sum(size < min_bytes for size in sizes) / max(len(sizes), 1)
        )
        incompressible_shares.append(
            sum(size > max_bytes for size in sizes) / max(len(sizes), 1)
        )
    limits = bands.band(np.array([len(text) for text in texts]))
    return [
        pa.array(metric, pa.float64())
        for metric in (ratios, *limits, repetitive_shares, incompressible_shares)
    ]


def _band_violation(bands: CompressionBands) -> Column:
    low_share = col("repetitive_chunk_share")
    high_share = col("incompressible_chunk_share")
    chunk_violation = when(low_share >= high_share, "repetitive chunks").otherwise(
        "incompressible chunks"
    )
    return (
        when(col("compression_ratio") < col("lowest_ratio"), "repetitive")
        .when(col("compression_ratio") > col("highest_ratio"), "incompressible")
        .when(low_share + high_share > bands.max_chunk_share, chunk_violation)
    )


def _compute_minhashes(texts: list[bytes]) -> pa.Array:
    """Return the MinHash of each text's word n-grams, shared by its exact duplicates and most near-duplicates."""
    hashes, n_words = word_hashes(texts)
    ngram_hashes, starts = window_hashes(hashes, n_words, _REPEAT_WINDOW)
    minhashes = np.full(len(texts), np.iinfo(np.int64).max)
    np.minimum.at(
        minhashes,
        lengths_to_segment_ids(n_words)[starts],
        mix_hash64(ngram_hashes).view(np.int64),
    )
    return pa.array(minhashes)


def _build_ratio_histogram(
    evaluated: DataFrame, bands: CompressionBands
) -> pd.DataFrame:
    """Return the total ``weight`` of each ratio bin (``step``) per ``length_class``.

    One text is sampled per MinHash and length class, and its chunks share a total weight equal to its own. This keeps
    heavily duplicated or very large texts from dominating the distribution.
    """

    def compute_metrics(batch: pa.RecordBatch) -> list[pa.Array]:
        compress = zstandard.ZstdCompressor(
            level=bands.level, write_content_size=False
        ).compress
        texts = utf8_texts(batch)
        ratios = [
            [
                len(compress(chunk)) / len(chunk)
                for chunk in _split_into_chunks(text, bands.chunk_bytes)
            ]
            for text in texts
        ]
        return [_compute_minhashes(texts), pa.array(ratios, pa.list_(pa.float64()))]

    with_metrics = add_computed_columns(
        evaluated.select("text", "compression_ratio"),
        compute_metrics,
        "family long, chunks array<double>",
    )
    length_class = floor(log(_LENGTH_CLASS_FACTOR, octet_length("text"))).alias(
        "length_class"
    )
    candidate = struct(xxhash64("text").alias("lot"), "compression_ratio", "chunks")
    samples = with_metrics.groupBy(length_class, "family").agg(
        F.min(candidate).alias("member")
    )

    text_ratios = struct(
        "length_class", array("member.compression_ratio").alias("ratios")
    )
    chunk_ratios = struct(
        lit(_CHUNK_CLASS).cast("long").alias("length_class"),
        col("member.chunks").alias("ratios"),
    )
    # Use decimals so the sum does not depend on aggregation order.
    weight = (1 / F.size("ratios")).cast("decimal(10, 9)").alias("weight")
    ratios = samples.select(inline(array(text_ratios, chunk_ratios))).where(
        F.size("ratios") > 0
    )
    ratios = ratios.select("*", weight).select(
        "length_class", "weight", explode("ratios").alias("ratio")
    )
    bins = ratios.groupBy(
        "length_class", F.round(col("ratio") * _RATIO_BINS).alias("step")
    )
    histogram = (
        bins.agg(F.sum("weight").cast("double").alias("weight")).toArrow().to_pandas()
    )
    return histogram.sort_values(["length_class", "step"])


def _weighted_median(values: np.ndarray, weights: np.ndarray) -> float:
    return float(np.quantile(values, 0.5, weights=weights, method="inverted_cdf"))


def fit_bands(
    documents: DataFrame,
    outer_bands: CompressionBands | None = None,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    deviations: tuple[float, float] = (3.5, 5.0),
    min_spread: float = 0.02,
    min_texts: int = 30,
) -> CompressionBands:
    """Narrow ``outer_bands`` to fit the ratios of the ``documents`` that pass both those bands and the word filters.

    Each length class, including the chunk class, gets bounds the given ``deviations`` below and above its median ratio.
    The upper margin is wider to allow for prose with rare words or accents. One deviation is the scaled MAD,
    which is robust to a minority of low-quality texts, with a floor of ``min_spread`` times the median.

    A class with fewer than ``min_texts`` deduplicated texts is too small to fit. Its bounds are interpolated if it is
    adjacent to a fitted class, and otherwise fall back to ``outer_bands``. The bands reflect the majority of the
    corpus, so fit and evaluate texts in a different script separately.
    """
    outer_bands = outer_bands or CompressionBands()
    evaluated = evaluate_quality(
        documents.select("text"), outer_bands, min_words, max_repeat_percent
    )
    histogram = _build_ratio_histogram(
        evaluated.where(col("kept") & col("compression_ratio").isNotNull()), outer_bands
    )

    fitted = {}
    for length_class, bins in histogram.groupby("length_class"):
        ratios = bins["step"].to_numpy() / _RATIO_BINS
        weights = bins["weight"].to_numpy()
        if round(weights.sum()) >= min_texts:
            median = _weighted_median(ratios, weights)
            spread = max(
                _MAD_SCALE * _weighted_median(abs(ratios - median), weights),
                min_spread * median,
            )
            outer_limits = (
                outer_bands.chunk_band()
                if length_class == _CHUNK_CLASS
                else outer_bands.band(_LENGTH_CLASS_BYTES[length_class])
            )
            band = median - deviations[0] * spread, median + deviations[1] * spread
            fitted[length_class] = tuple(np.clip(band, *outer_limits).tolist())

    chunk_limits = fitted.pop(_CHUNK_CLASS, outer_bands.chunk_band())
    limits = tuple(
        (size, *map(float, fitted.get(length_class) or outer_bands.band(size)))
        for length_class, size in enumerate(_LENGTH_CLASS_BYTES.tolist())
        if length_class in fitted
        or fitted.keys().isdisjoint([length_class - 1, length_class + 1])
    )
    return replace(
        outer_bands,
        limits=limits if fitted else outer_bands.limits,
        chunk_limits=chunk_limits,
    )


def evaluate_quality(
    documents: DataFrame,
    bands: CompressionBands | None = None,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add quality metrics and a ``kept`` flag to each document, without shuffling any text.

    If ``bands`` is omitted, ``fit_bands`` derives them in an initial pass over all documents.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (occurrences of ``#*$%&|<>``).
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words in any trigram that occurs more than once in the text.
    - ``compression_ratio``, its bounds ``lowest_ratio`` and ``highest_ratio``, and the shares of out-of-band chunks.
    - ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeat_percent`` percent of them repeated.
    - ``band_violation``: how the text violates ``bands``, or null. Bounds are inclusive.

    A null or empty text has zero counts and a null ratio, and fails the word count check. Results depend only on the
    text and the bands, so duplicate rows get the same result and empty input gives empty output. Input columns with
    these names are overwritten.
    """
    bands = bands or fit_bands(
        documents, min_words=min_words, max_repeat_percent=max_repeat_percent
    )

    def compute_metrics(batch: pa.RecordBatch) -> list[pa.Array]:
        texts = utf8_texts(batch)
        return [
            *_compute_word_metrics(texts),
            *_compute_compression_metrics(texts, bands),
        ]

    too_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    base_failed = (col("n_words") < min_words) | too_repetitive
    failures = {"base_failed": base_failed, "band_violation": _band_violation(bands)}
    evaluated = add_computed_columns(
        documents, compute_metrics, _METRICS_SCHEMA
    ).withColumns(failures)
    return evaluated.withColumn(
        "kept", ~col("base_failed") & col("band_violation").isNull()
    )
