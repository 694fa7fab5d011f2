"""Skew-aware partitioning that lets deduplication and a single-key join share one shuffle with bounded partitions.

A plain ``distinct`` first builds a hash table over a whole input split, which saves nothing when most rows are unique,
and a subsequent join to a large table shuffles all rows again.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence, when, xxhash64

# Salt that spreads a hot key across partitions. All other keys use salt 0.
SALT_COLUMN = "_lane"

_MOST_ROWS = 1_000_000
_MIN_ROWS_PER_PARTITION = 50_000
_SAMPLES_PER_PARTITION = 512
_HOT_KEY_SAMPLE_THRESHOLD = _SAMPLES_PER_PARTITION // 8


def estimate_partition_count(spark: SparkSession, row_count: int) -> int:
    """Estimate the partitions needed for each task to sort or hash in memory and to use the available cores."""
    cores = spark.sparkContext.defaultParallelism
    return max(
        math.ceil(row_count / _MOST_ROWS),
        min(cores, row_count // _MIN_ROWS_PER_PARTITION),
        2,
    )


@dataclass(frozen=True)
class KeyLayout:
    """Hash partitioning by ``key`` into ``partitions``. ``hot`` keys are salted; ``copied`` keys have many duplicates.

    The layout only affects how work is distributed, never the results.
    """

    key: str
    partitions: int
    hot: tuple = ()
    copied: tuple = ()

    @classmethod
    def of(cls, df: DataFrame, key: str) -> "KeyLayout":
        """Eagerly count and sample ``df`` to detect keys and duplicate groups that exceed an eighth of a partition."""
        row_count = df.count()
        num_partitions = estimate_partition_count(df.sparkSession, row_count)
        sample = df.sample(
            fraction=min(
                _SAMPLES_PER_PARTITION * num_partitions / max(row_count, 1), 1.0
            ),
            seed=0,
        )
        duplicate_counts = sample.groupBy(key, xxhash64(*df.columns)).count()
        key_stats = duplicate_counts.groupBy(key).agg(
            F.sum("count").alias("rows"), F.max("count").alias("copies")
        )
        hot_keys = {
            value: max_duplicates
            for value, _, max_duplicates in key_stats.where(
                col("rows") > _HOT_KEY_SAMPLE_THRESHOLD
            ).collect()
        }
        return cls(
            key,
            num_partitions,
            tuple(hot_keys),
            tuple(
                value
                for value in hot_keys
                if hot_keys[value] > _HOT_KEY_SAMPLE_THRESHOLD
            ),
        )

    def _is_among(self, values: tuple) -> Column:
        matches_non_null = col(self.key).isin(
            [value for value in values if value is not None]
        )
        return when(col(self.key).isNull(), None in values).otherwise(matches_non_null)

    def _lanes(self) -> Column:
        return when(self._is_among(self.hot), self.partitions).otherwise(1)

    def counted(self, df: DataFrame) -> DataFrame:
        """Return distinct rows with ``SALT_COLUMN`` and ``count``, pre-aggregating large duplicate groups."""
        counts = df.withColumn("count", lit(1).cast("long"))
        if self.copied:
            has_many_duplicates = self._is_among(self.copied)
            counts = counts.where(~has_many_duplicates).union(
                df.where(has_many_duplicates).groupBy(*df.columns).count()
            )
        salted = counts.withColumn(
            SALT_COLUMN, pmod(F.hash(*df.columns), self._lanes())
        )
        repartitioned = salted.repartition(self.partitions, self.key, SALT_COLUMN)
        return repartitioned.groupBy(*df.columns, SALT_COLUMN).agg(
            F.sum("count").alias("count")
        )

    def distinct(self, df: DataFrame) -> DataFrame:
        """Deduplicate rows and add ``SALT_COLUMN``."""
        return self.counted(df).drop("count")

    def lookup(self, facts: DataFrame, table: DataFrame) -> DataFrame:
        """Left-join ``table`` to salted ``facts`` without reshuffling them, replicating hot keys once per salt."""
        replicated = table.withColumn(
            "_table_lane", explode(sequence(lit(0), self._lanes() - 1))
        )
        condition = [
            col(self.key) == col("_table_key"),
            col(SALT_COLUMN) == col("_table_lane"),
        ]
        joined = facts.join(
            replicated.withColumnRenamed(self.key, "_table_key"), condition, "left"
        )
        return joined.drop(SALT_COLUMN, "_table_key", "_table_lane")

    def gather(
        self,
        df: DataFrame,
        *by: str,
        combine: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Repartition by the key and ``by`` columns to co-locate each group. Use for groups with few distinct rows.

        Rows with hot keys are first reduced by ``combine``, which defaults to deduplication.
        """
        if self.hot:
            is_hot_key = self._is_among(self.hot)
            hot_rows = df.where(is_hot_key)
            df = df.where(~is_hot_key).union(
                combine(hot_rows) if combine else hot_rows.distinct()
            )
        return df.repartition(self.partitions, self.key, *by)
