"""Test helpers for measuring the resource usage of Spark jobs from their task metrics."""

from collections.abc import Callable
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from cohortlake.catalog import SCHEMAS, SourceTable
from cohortlake.session import configure
from cohortlake.sources.scratch import materialize


class StageMetrics(NamedTuple):
    result: object
    read_rows: int
    shuffled_rows: int
    most_tasks: int


def collect_stage_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> StageMetrics:
    """Run ``action`` and return its result with stage metrics aggregated across all jobs it triggers."""
    sc = spark.sparkContext._jsc.sc()
    job_tag = uuid4().hex
    sc.addJobTag(job_tag)
    try:
        result = action()
    finally:
        sc.removeJobTag(job_tag)
    sc.listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        sid
        for job_id in tracker.getJobIdsForTag(job_tag)
        for sid in tracker.getJobInfo(job_id).get().stageIds()
    }
    stages = [
        sc.statusStore().lastStageAttempt(sid)
        for sid in stage_ids
        if tracker.getStageInfo(sid).isDefined()
    ]
    return StageMetrics(
        result,
        sum(stage.inputRecords() for stage in stages),
        sum(stage.shuffleWriteRecords() for stage in stages),
        max(stage.numCompleteTasks() for stage in stages),
    )


def create_low_broadcast_threshold_session(spark: SparkSession) -> SparkSession:
    """Create a session in which a few thousand keys exceed the broadcast join threshold."""
    session = configure(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    return session


def deliveries(
    spark: SparkSession, table: SourceTable, count: int, **column_exprs: str
) -> DataFrame:
    """Generate and materialize a staging table with ``count`` rows.

    ``column_exprs`` maps column names to SQL expressions over the row number ``id``.
    Unspecified columns are null, except ``_raw_row_id``, which defaults to ``id``.
    """
    column_exprs = {"_raw_row_id": "id"} | column_exprs
    fields = [
        column_ddl.split() for column_ddl in SCHEMAS[table.staging_name].split(", ")
    ]
    select_exprs = (
        f"CAST({column_exprs.get(name, 'NULL')} AS {data_type}) AS {name}"
        for name, data_type in fields
    )
    return materialize(
        spark.range(1, count + 1, 1, 1).selectExpr(*select_exprs), table.name
    )
