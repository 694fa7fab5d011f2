"""Pipeline from raw documents to an encoded training mix: filter, deduplicate, mix and encode.

Each stage takes a session, the previous stage's output and the input table directory. Documents have nullable
``doc_id``, ``text`` and ``source`` columns. All other columns pass through the first four stages unchanged, regardless
of their names. Text is never truncated, and empty input produces empty output.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, when

from orderloom.llm.compression_quality import evaluate_quality
from orderloom.llm.corpus import with_storage_row_number, read_corpus_table, store
from orderloom.llm.curriculum import Curriculum, build_tiered_schedules
from orderloom.llm.jaccard_join import drop_near_duplicates
from orderloom.llm.line_dedup import drop_common_lines
from orderloom.llm.sentence_pieces import PieceCodec

_KNOWN_COLUMNS = ("doc_id", "text", "source", "n_chars")


def _apply_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a transform with the passthrough columns temporarily renamed, so its output cannot overwrite them."""
    temp_names = [
        name if name in _KNOWN_COLUMNS else f"passenger_{index}"
        for index, name in enumerate(docs.columns)
    ]
    return transform(docs.toDF(*temp_names)).select(*temp_names).toDF(*docs.columns)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short (including null or empty), repetitive or incompressible.

    Compression thresholds are fitted to the input. Duplicate rows are either all kept or all dropped.
    """
    return _apply_preserving_columns(
        docs, lambda df: evaluate_quality(df).where("kept")
    )


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more rows, and recompute ``n_chars`` where the text changed.

    No rows are dropped, even if their text becomes empty. Null text stays null.
    """

    def deduplicate_lines(df: DataFrame) -> DataFrame:
        cleaned = drop_common_lines(df)
        if "n_chars" not in df.columns:
            return cleaned
        length = F.length("text").cast(df.schema["n_chars"].dataType)
        return cleaned.withColumn(
            "n_chars", when(size("dropped_lines") > 0, length).otherwise(col("n_chars"))
        )

    return _apply_preserving_columns(docs, deduplicate_lines)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ``doc_id`` in each near-duplicate cluster, and a single copy of any duplicate row.

    Documents with null text or no words are never clustered, so they are kept.
    """
    return _apply_preserving_columns(docs, drop_near_duplicates)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times to match the source weights, and sort into training order.

    Null is treated as its own source, documents with no words are never sampled, and duplicate rows count separately.
    """
    return _apply_preserving_columns(
        docs, lambda df: Curriculum(df, build_tiered_schedules(df)).documents()
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with its best and alternative SentencePiece encodings; null or empty text yields no ids.

    ``training_order`` is the zero-based row number in the stored mix. Sort by it for training, since multi-file tables
    are not read in order. Existing columns that share its name or that of an encoder output are overwritten.
    """
    return (
        PieceCodec()
        .encode(with_storage_row_number(docs, "training_order"))
        .drop("text")
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_common_lines),
    ("near_duplicates", remove_near_duplicates),
    ("source_mix", mix_sources),
    ("sentence_pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materialising each result in the shared directory.

    Output rows are unordered; ``training_order`` holds the curriculum order.
    """
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
