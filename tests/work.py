"""Test helper for collecting Spark task metrics from a block of code."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class ExecutionMetrics:
    rows_read: int = 0
    rows_written: int = 0
    rows_shuffled: int = 0
    most_shuffled_to_a_task: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[ExecutionMetrics]:
    """Collect metrics for Spark jobs run in the block. The yielded object is populated on exit."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    metrics = ExecutionMetrics()
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        tasks = status_store.taskList(stage_id, 0, 10_000)
        for task_metrics in (
            tasks.apply(i).taskMetrics().get() for i in range(tasks.size())
        ):
            metrics.rows_read += task_metrics.inputMetrics().recordsRead()
            metrics.rows_written += task_metrics.outputMetrics().recordsWritten()
            metrics.rows_shuffled += task_metrics.shuffleWriteMetrics().recordsWritten()
            shuffle_records_read = task_metrics.shuffleReadMetrics().recordsRead()
            metrics.most_shuffled_to_a_task = max(
                metrics.most_shuffled_to_a_task, shuffle_records_read
            )
