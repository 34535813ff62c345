"""Helpers for collecting Spark stage and shuffle metrics in tests."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager, suppress

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from tests.support import settings

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list]:
    """Disable automatic broadcast joins and yield a list that is populated on exit with the stages run in the block."""
    jvm_context = spark.sparkContext._jsc.sc()
    stages = []

    def get_job_ids() -> set[int]:
        jvm_context.listenerBus().waitUntilEmpty()
        jobs_newest_first = jvm_context.statusStore().jobsList(None)
        return (
            set()
            if jobs_newest_first.isEmpty()
            else set(range(jobs_newest_first.head().jobId() + 1))
        )

    previous_job_ids = get_job_ids()
    tracker = spark.sparkContext.statusTracker()
    with settings(spark, NO_BROADCAST_CONF):
        yield stages
    new_job_ids = get_job_ids() - previous_job_ids
    status_store = jvm_context.statusStore()
    for stage_id in {
        stage_id
        for job_id in new_job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        # In a long session the status store evicts skipped stages first. Every executed stage must still be present.
        with suppress(Py4JJavaError):
            stages.append(status_store.lastStageAttempt(stage_id))
    completed_count = sum(stage.status().toString() == "COMPLETE" for stage in stages)
    assert completed_count >= sum(
        status_store.job(job_id).numCompletedStages() for job_id in new_job_ids
    )


def count_shuffled_rows(stages: list) -> int:
    return sum(stage.shuffleWriteRecords() for stage in stages)
