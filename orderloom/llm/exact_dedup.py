"""Exact deduplication against a persistent index of text digests, using only DataFrame and SQL operations."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    struct,
    unhex,
    when,
)

from orderloom.llm.corpus import WHITESPACE_PATTERN, Corpus, store, text_or_empty
from orderloom.operators.joins import lookup
from orderloom.sources.files import exists, join_path, publish_text, read_text


class DigestIndex:
    """The SHA-256 digests of all texts seen so far, stored as a Parquet table bucketed and sorted by digest.

    Texts are duplicates if they match after removing ASCII whitespace, so null, empty and blank texts all match. Each
    batch is compared with the index using a sort-merge anti-join, which shuffles the batch's digests but never the
    index or any text. New digests are then appended as one sorted file per bucket.

    The index is stored in ``folder`` and can be reopened by later sessions, but supports only one writer at a time.
    ``buckets`` is fixed at creation and defaults to the session's number of shuffle partitions.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int | None = None):
        metadata_path = join_path(folder, "_BUCKETS")
        if not exists(spark, metadata_path):
            publish_text(
                spark,
                metadata_path,
                str(buckets or spark.conf.get("spark.sql.shuffle.partitions")),
            )
        self.buckets = int(read_text(spark, metadata_path))
        self._spark = spark
        self._table = (
            f"digest_index_{hashlib.sha256(metadata_path.encode()).hexdigest()[:16]}"
        )
        location = str(folder).replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._table} (digest binary, keep_id bigint, batch_id string) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{location}'"
        )

    def entries(self) -> DataFrame:
        """Return each ``digest`` with its retained document (``keep_id``) and the ``batch_id`` that inserted it."""
        self._spark.catalog.refreshTable(self._table)
        return self._spark.table(self._table)

    def unseen(self, digests: DataFrame) -> DataFrame:
        """Return the rows whose ``digest`` is not in the index."""
        return digests.join(self.entries().hint("merge"), "digest", "left_anti")

    def add(self, documents: DataFrame, batch_id: str) -> DataFrame:
        """Add a batch to the index and return the deduplication result for each row.

        Among duplicates, the document from the earliest batch is kept. Ties within a batch go to the text with the
        most code points, then the smallest ``doc_id`` (nulls last); among identical rows exactly one is kept. Retries
        are idempotent: re-adding a batch under the same ``batch_id``, for example after a failure, appends only the
        missing digests and returns the same results.

        The output columns are ``doc_id``, ``keep_id`` (ID of the retained row), ``group_size`` (matching texts in this
        batch), ``kept`` and ``text_sha256``. Other input columns are ignored, and an empty batch returns no rows.
        """
        return self._add(Corpus(documents), batch_id).drop("key")

    def deduplicate(self, documents: DataFrame, batch_id: str) -> DataFrame:
        """Add a batch as in ``add`` and return the retained documents with all their columns."""
        corpus = Corpus(documents)
        return corpus.fetch(self._add(corpus, batch_id).where("kept").select("key"))

    def _add(self, corpus: Corpus, batch_id: str) -> DataFrame:
        digests = corpus.select(
            col("doc_id").cast("long"),
            unhex(
                sha2(regexp_replace(text_or_empty(), WHITESPACE_PATTERN, ""), 256)
            ).alias("digest"),
            length(text_or_empty()).alias("length"),
            monotonically_increasing_id().alias("row"),
        )
        digests = store(digests, "digests")
        sort_key = struct(
            -col("length"), col("doc_id").isNull(), "doc_id", "key", "row"
        )
        groups = digests.groupBy("digest").agg(
            count("*").alias("group_size"), F.min(sort_key).alias("best")
        )
        groups = store(
            groups.select("digest", "group_size", "best.doc_id", "best.row"), "groups"
        )

        new_entries = self.unseen(groups).select("digest", "doc_id", lit(batch_id))
        new_entries.repartition(self.buckets, "digest").write.insertInto(self._table)

        kept_row_id = when(col("batch_id") == batch_id, col("row")).alias("winner")
        resolved = groups.join(self.entries().hint("merge"), "digest").select(
            "digest", "keep_id", "group_size", kept_row_id
        )
        return lookup(digests, resolved, "digest").select(
            "key",
            "doc_id",
            "keep_id",
            "group_size",
            col("row").eqNullSafe(col("winner")).alias("kept"),
            lower(F.hex("digest")).alias("text_sha256"),
        )
