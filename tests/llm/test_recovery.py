"""Tests that results are unchanged when shuffle output is lost mid-stage, as happens on executor loss."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest

from orderloom.llm import queries
from orderloom.llm.corpus import read_corpus_table
from tests.support import assert_same_table

SHUFFLING_QUERIES = [
    queries.exact_duplicates,
    queries.common_line_removal,
    queries.source_mix,
    queries.repeated_passage_removal,
    queries.near_duplicate_groups,
    queries.language_model_scores,
]


@contextmanager
def losing_shuffles(spark):
    """Drop all shuffle output once per job, while a stage has both started and pending tasks.

    That stage's tasks then read from different attempts of the upstream stages. Yields the IDs of the retried stages.
    """
    status_tracker = spark.sparkContext.statusTracker()
    map_output_tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    stop_event = Event()
    disrupted_jobs = set()
    retried_stages = set()

    def inject_shuffle_loss():
        while not stop_event.wait(0.01):
            active_jobs = set(status_tracker.getActiveJobsIds())
            stages = list(
                filter(
                    None,
                    map(
                        status_tracker.getStageInfo, status_tracker.getActiveStageIds()
                    ),
                )
            )
            retried_stages.update(
                stage.stageId for stage in stages if stage.currentAttemptId
            )
            is_mid_stage = any(
                0 < stage.numCompletedTasks + stage.numActiveTasks < stage.numTasks
                for stage in stages
            )
            if is_mid_stage and active_jobs and active_jobs.isdisjoint(disrupted_jobs):
                disrupted_jobs.update(active_jobs)
                map_output_tracker.removeOutputsOnHost(
                    spark.sparkContext._jsc.sc()
                    .env()
                    .blockManager()
                    .blockManagerId()
                    .host()
                )

    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(inject_shuffle_loss)
        try:
            yield retried_stages
        finally:
            stop_event.set()
        future.result()


@pytest.fixture(scope="module")
def split_dir(spark, small_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("split-corpus")
    read_corpus_table(spark, small_dir).repartition(4).write.parquet(
        str(data_dir / "documents.parquet")
    )
    return str(data_dir)


@pytest.mark.parametrize("query", SHUFFLING_QUERIES)
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, settings, split_dir, query
):
    expected = query(spark, split_dir).toArrow()
    two_wave_partitions = str(spark.sparkContext.defaultParallelism + 4)
    settings(
        {
            "spark.sql.shuffle.partitions": two_wave_partitions,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    with losing_shuffles(spark) as retried_stages:
        recovered = query(spark, split_dir).toArrow()
    assert_same_table(recovered, expected)
    if not retried_stages:
        pytest.skip("every stage ended before a loss could reach it")
