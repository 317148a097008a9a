"""Read-only data quality checks over a folder of staging tables."""

import logging

from pyspark.sql import DataFrame, SparkSession

from cohortlake.catalog import SOURCE_TABLES, SourceTable
from cohortlake.concurrency import map_concurrently, run_concurrently
from cohortlake.errors import CheckFailed
from cohortlake.plans.model.tables import StagedModel
from cohortlake.plans.quality import assumptions, ledger, profiles
from cohortlake.sources.folder import Folder, filter_historical
from cohortlake.sources.scratch import materialize

log = logging.getLogger(__name__)


def value_quality_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing, blank, malformed and inconsistent values, and flag whether each delivery is in the model."""
    return ledger.find_value_issues(Folder(spark, data_dir))


def exact_duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deliveries whose raw content is identical to that of a later delivery."""
    return ledger.find_exact_duplicates(Folder(spark, data_dir))


def superseded_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deliveries superseded by another delivery with the same business key."""
    return ledger.superseded(Folder(spark, data_dir))


def unreadable_value_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find non-blank values that fail to parse, to distinguish rejected values from missing ones."""
    return ledger.find_unparseable_values(Folder(spark, data_dir))


def staging_delivery_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count business keys, exact duplicates and corrections in each staging table."""
    return profiles.profile_deliveries(Folder(spark, data_dir))


def staging_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, blanks, and distinct raw and normalised values in each source column."""
    return profiles.profile_columns(Folder(spark, data_dir))


def unmatched_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, unparseable, unmatched and matched values for each of the eight foreign keys."""
    return profiles.profile_foreign_keys(Folder(spark, data_dir))


def subscription_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods that overlap, end before they start, or end in a plan change with no successor period."""
    return assumptions.find_history_issues(StagedModel.of_folder(spark, data_dir))


def experiment_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate, cross-arm and cross-experiment assignments and the treatment share of each experiment."""
    return assumptions.check_experiment_integrity(
        StagedModel.of_folder(spark, data_dir)
    )


def payment_price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare payments with the list prices used to impute missing amounts."""
    return assumptions.check_price_conformity(StagedModel.of_folder(spark, data_dir))
