"""Queries that run the corpus operators on a directory of Parquet tables, returning digests instead of output text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    crc32,
    get,
    octet_length,
    regexp_extract,
    sha2,
    size,
)

from orderloom.llm.compression_quality import evaluate_quality
from orderloom.llm.corpus import read_corpus_table, text_or_empty
from orderloom.llm.curriculum import Curriculum, build_tiered_schedules
from orderloom.llm.exact_dedup import DigestIndex
from orderloom.llm.jaccard_join import group_near_duplicates
from orderloom.llm.line_dedup import drop_common_lines
from orderloom.llm.pitman_yor import PitmanYorModel
from orderloom.llm.sentence_pieces import PieceCodec
from orderloom.llm.substring_dedup import remove_repeated_passages
from orderloom.llm.url_rules import classify_urls, mine_block_rules, url_part
from orderloom.operators.joins import lookup
from orderloom.sources.scratch import create_working_folder

SITE_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def exact_duplicates(
    spark: SparkSession,
    data_dir: str,
    index_dir: str | None = None,
    batch_id: str | None = None,
) -> DataFrame:
    """Add the documents to the digest index in ``index_dir`` (a new one by default) and report which are kept."""
    index = DigestIndex(
        spark, index_dir or create_working_folder(spark, "digest-index")
    )
    return index.add(read_corpus_table(spark, data_dir), batch_id or str(data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word statistics and compression ratio, and whether it passes the quality rules."""
    evaluated = evaluate_quality(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return evaluated.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "compression_ratio",
        "band_violation"
    )


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines shared by ten or more documents, and return line counts and a digest of the remaining text."""
    return drop_common_lines(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_lines",
        size("dropped_lines").cast("long").alias("n_dropped"),
        sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a Pitman-Yor model trained on about 90% of the corpus."""
    held_out = (crc32(col("doc_id").cast("string")) % 10).eqNullSafe(0)
    scored = PitmanYorModel().score(read_corpus_table(spark, data_dir), ~held_out)
    metric_cols = (
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    )
    return scored.select("doc_id", held_out.alias("held_out"), *metric_cols)


def piece_encodings(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Return each document's four best SentencePiece encodings, and whether the best decodes back to its text."""
    return (
        PieceCodec(model_file)
        .encode(read_corpus_table(spark, data_dir).select("doc_id", "text"))
        .drop("text")
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in an earlier document, and return counts and a digest of the remaining bytes."""
    return remove_repeated_passages(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a Jaccard similarity threshold of 0.8."""
    return group_near_duplicates(read_corpus_table(spark, data_dir)).select(
        "doc_id", "n_shingles", "component_id"
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, doc_id_pattern: str = r"/([0-9]+)[^/]*/?$"
) -> DataFrame:
    """Allow or block each page using ``SITE_RULES``, falling back to rules mined from low-quality or toxic pages.

    Labels are keyed by document. ``doc_id_pattern`` extracts the join key from the URL path, by default the leading
    number of the last segment. Pages without a document id are still classified but are excluded from rule mining.
    """
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    doc_id = regexp_extract(url_part(col("url"), "path"), doc_id_pattern, 1).try_cast(
        "long"
    )
    is_blocked = bool_or((col("quality") == 0) | (col("toxic") == 1)).alias("blocked")
    labels = (
        read_corpus_table(spark, data_dir, "labels").groupBy("doc_id").agg(is_blocked)
    )
    labelled = lookup(pages.withColumn("doc_id", doc_id), labels, "doc_id", "inner")
    classified = classify_urls(pages, SITE_RULES, mine_block_rules(labelled))
    mined_rule = array_join("mined_rule.tokens", " ").alias("mined_rule")
    return classified.select("page_id", "host", "path", "rule", "verdict", mined_rule)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and first training position under a tiered curriculum."""
    documents = read_corpus_table(spark, data_dir)
    plan = Curriculum(documents, build_tiered_schedules(documents)).plan()
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        get("positions", 0).alias("position"),
    )
