"""Checks and views of the page archive, read from a folder with ``raw_pages`` and the control tables."""

from pyspark.sql import DataFrame, SparkSession

from cohortlake.catalog import (
    ARCHIVE,
    ASSIGNMENTS,
    CAMPAIGNS,
    EXTRACT_RUNS,
    MANIFEST,
    WATERMARKS,
)
from cohortlake.plans.archive import runs
from cohortlake.plans.archive.pages import (
    flatten,
    inspect_pages,
    filter_by_load_type,
    detect_schema_drift,
)
from cohortlake.plans.archive.replay import audit_replay
from cohortlake.sources.folder import Folder
from cohortlake.sources.scratch import materialize


def archive_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the archive's contents per run and table against the output that each extraction recorded."""
    tables = Folder(spark, data_dir)
    return runs.inventory(tables[ARCHIVE], tables[EXTRACT_RUNS])


def page_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every archived object against the page contract and report its first violation, if any."""
    headers_df = inspect_pages(Folder(spark, data_dir)[ARCHIVE])
    return headers_df.selectExpr("source_s3_key", "fault IS NULL AS is_valid", "fault")


def page_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing columns, new columns and type changes in archived rows before they silently load as strings."""
    return detect_schema_drift(Folder(spark, data_dir)[ARCHIVE])


def run_cursor_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each run's pages are contiguous between the cursors that its extraction recorded."""
    tables = Folder(spark, data_dir)
    return runs.check_cursors(
        tables[ARCHIVE], inspect_pages(tables[ARCHIVE]), tables[EXTRACT_RUNS]
    )


def run_acceptance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine whether each archived run can be loaded, based on its inventory, page and cursor checks."""
    tables = Folder(spark, data_dir)
    return runs.check_run_acceptance(
        tables[ARCHIVE], inspect_pages(tables[ARCHIVE]), tables[EXTRACT_RUNS]
    )


def flatten_assignment_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all valid assignment pages into the staging schema, with full lineage."""
    return flatten(Folder(spark, data_dir)[ARCHIVE], ASSIGNMENTS).drop("is_backfilled")


def flatten_campaign_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all valid campaign pages into one schema, including those that predate an added source column."""
    return flatten(Folder(spark, data_dir)[ARCHIVE], CAMPAIGNS).select(
        "source_s3_key",
        "row_position",
        "_raw_row_id",
        *CAMPAIGNS.source_columns,
        "is_backfilled",
        "source_run_id"
    )


def archive_replay_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which loaded pages can still be replayed, and count row mismatches between staging and the archive."""
    tables = Folder(spark, data_dir)
    return audit_replay(tables[ARCHIVE], tables)
