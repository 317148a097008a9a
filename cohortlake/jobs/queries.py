"""Dry runs of each job against a folder of tables.

A dry run executes the full job, but writes to a new directory under ``spark.checkpoint.dir``, leaves the
input folder unchanged, and returns the job's summary. Run timestamps are fixed, so results are
deterministic. For persistent output, call the jobs with your own stores, or use the CLI.
"""

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from cohortlake.catalog import (
    ARCHIVE,
    EXTRACT_RUNS,
    QUALITY_ISSUES,
    PAYMENTS,
    PERIODS,
    SOURCE_NAMES,
    WATERMARKS,
    Tables,
)
from cohortlake.concurrency import run_concurrently
from cohortlake.operators.fingerprint import Fingerprint
from cohortlake.operators.joins import union_by_name
from cohortlake.plans.archive.pages import with_key_parts
from cohortlake.plans.model.tables import StagedModel
from cohortlake.plans.reporting.datasets import Reporting
from cohortlake.sources.folder import (
    Folder,
    LazyTables,
    to_source_tables,
    filter_historical,
    create_local_df,
)
from cohortlake.sources.scratch import scratch_path
from cohortlake.sources.store import Snapshot, TableStore

FIRST_BUILD_AT = datetime(2026, 11, 1, tzinfo=UTC)
SECOND_BUILD_AT = datetime(2026, 11, 2, tzinfo=UTC)
HISTORICAL_EXTRACT_AT = datetime(2026, 11, 2, 6, tzinfo=UTC)
INCREMENTAL_EXTRACT_AT = datetime(2026, 11, 3, 6, tzinfo=UTC)
LOADED_AT = datetime(2026, 11, 3, 7, tzinfo=UTC)


def _create_scratch_store(spark: SparkSession, label: str) -> TableStore:
    return TableStore(spark, scratch_path(spark, label))


def _cursors_after_historical_load(folder: Folder) -> dict[str, int]:
    cursors_df = union_by_name(
        df.selectExpr(
            f"'{table_name}' AS table_name", "CAST(_raw_row_id AS BIGINT) AS cursor"
        )
        for table_name, df in to_source_tables(filter_historical(folder)).items()
    )
    return dict.fromkeys(SOURCE_NAMES, 0) | dict(
        cursors_df.groupBy("table_name").max("cursor").collect()
    )
