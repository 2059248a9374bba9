"""Shuffle, output and memory metrics collected from a query's completed stages."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class QueryMetrics:
    shuffled_rows: int
    written_rows: int
    rows_per_task: float
    memory_per_task: float


def measure_query(
    spark: SparkSession, build_query: Callable[[], DataFrame]
) -> QueryMetrics:
    """Run a query and return its metrics. ``rows_per_task`` is the highest per-stage mean of shuffle rows read."""
    context = spark.sparkContext
    tag = uuid.uuid4().hex
    context.addJobTag(tag)
    try:
        build_query().toArrow()
    finally:
        context.removeJobTag(tag)
    jvm_context = context._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    jobs = map(
        context.statusTracker().getJobInfo,
        jvm_context.statusTracker().getJobIdsForTag(tag),
    )
    # In a long-running session, Spark evicts skipped stages from the status store first.
    stage_ids = {
        sid
        for job in jobs
        for sid in job.stageIds
        if context.statusTracker().getStageInfo(sid)
    }
    stages = [jvm_context.statusStore().lastStageAttempt(sid) for sid in stage_ids]
    return QueryMetrics(
        shuffled_rows=sum(stage.shuffleWriteRecords() for stage in stages),
        written_rows=sum(stage.outputRecords() for stage in stages),
        rows_per_task=max(
            stage.shuffleReadRecords() / max(stage.numTasks(), 1) for stage in stages
        ),
        memory_per_task=max(
            stage.peakExecutionMemory() / max(stage.numTasks(), 1) for stage in stages
        ),
    )
