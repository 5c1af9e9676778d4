"""Helpers for collecting shuffle, output and memory metrics from Spark tasks."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class TaskMetrics:
    """Total shuffle and output row counts, and the highest peak execution memory of any task."""

    shuffled_rows: int = 0
    written_rows: int = 0
    task_bytes: int = 0
    writing_task_bytes: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[TaskMetrics]:
    """Collect task metrics for the jobs run in this block. The yielded object is populated on exit."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    metrics = TaskMetrics()
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    for stage_id in {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        tasks = status_store.taskList(stage_id, 0, 10_000)
        for index in range(tasks.size()):
            task_metrics = tasks.apply(index).taskMetrics()
            if task_metrics.isEmpty():
                continue
            peak_memory = task_metrics.get().peakExecutionMemory()
            records_written = task_metrics.get().outputMetrics().recordsWritten()
            metrics.shuffled_rows += (
                task_metrics.get().shuffleWriteMetrics().recordsWritten()
            )
            metrics.written_rows += records_written
            metrics.task_bytes = max(metrics.task_bytes, peak_memory)
            metrics.writing_task_bytes = max(
                metrics.writing_task_bytes, peak_memory if records_written else 0
            )
