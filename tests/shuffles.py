"""Measure a code block's shuffle writes using the stage metrics in Spark's in-memory status store."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def finished_stages(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with the metrics of each stage run in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    stages += [
        store.lastStageAttempt(stage_id)
        for stage_id in filter(tracker.getStageInfo, stage_ids)
    ]
    assert stages


def count_shuffle_stages(stages: list, min_records: int) -> int:
    """Count the stages that wrote at least ``min_records`` shuffle records."""
    return sum(stage.shuffleWriteRecords() >= min_records for stage in stages)


def shuffled_bytes(stages: list) -> int:
    return sum(stage.shuffleWriteBytes() for stage in stages)
