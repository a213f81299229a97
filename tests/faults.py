"""Fault injection that simulates repeated worker failures while jobs are running."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, Row, SparkSession

from riskloom.session import map_concurrently
from tests.support import assert_same_rows

Job = Callable[[SparkSession, str], DataFrame]

_JOB_GROUP = "spark.jobGroup.id"
_SECONDS_BETWEEN_LOSSES = 2


def assert_recovers_from_block_loss(
    spark: SparkSession, jobs: Sequence[Job], data_dir: str
) -> None:
    """Assert that repeated loss of shuffle output and cached blocks does not change job results."""

    def collect_results() -> list[list[Row]]:
        return map_concurrently(spark, lambda job: job(spark, data_dir).collect(), jobs)

    baseline_results = collect_results()
    with _job_group(spark) as group_id, _inject_block_loss(spark):
        recovered_results = collect_results()
    assert _has_retried_stage(spark, group_id), "no loss hit a running job"
    for actual, expected in zip(recovered_results, baseline_results):
        assert_same_rows(actual, expected)


@contextmanager
def _job_group(spark: SparkSession) -> Iterator[str]:
    spark.sparkContext.setLocalProperty(_JOB_GROUP, group_id := uuid.uuid4().hex)
    try:
        yield group_id
    finally:
        spark.sparkContext.setLocalProperty(_JOB_GROUP, None)


@contextmanager
def _inject_block_loss(spark: SparkSession) -> Iterator[None]:
    context = spark._jsc.sc()
    stop_event = threading.Event()
    block_manager = context.env().blockManager()

    def drop_blocks_until_stopped() -> None:
        while not stop_event.wait(_SECONDS_BETWEEN_LOSSES):
            context.dagScheduler().workerRemoved(
                "worker", block_manager.blockManagerId().host(), "lost"
            )
            for rdd_id in list(spark._jsc.getPersistentRDDs()):
                block_manager.master().removeRdd(rdd_id, False)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_blocks_until_stopped)
        try:
            yield
        finally:
            stop_event.set()
        future.result()


def _has_retried_stage(spark: SparkSession, group_id: str) -> bool:
    tracker = spark.sparkContext.statusTracker()
    jobs = filter(None, map(tracker.getJobInfo, tracker.getJobIdsForGroup(group_id)))
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    return any(stage and stage.currentAttemptId > 0 for stage in stages)
