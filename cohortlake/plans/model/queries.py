"""Queries that derive each typed table from a folder of staging tables."""

from pyspark.sql import DataFrame, SparkSession

from cohortlake.catalog import (
    ASSIGNMENTS,
    CAMPAIGN_DAILY,
    CAMPAIGNS,
    CUSTOMERS,
    PAYMENTS,
    PERIODS,
    PLANS,
)
from cohortlake.plans.model.conform import get_current_rows
from cohortlake.sources.folder import Folder


def conform_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per plan, using the delivery with the latest business date."""
    return get_current_rows(Folder(spark, data_dir), PLANS)


def conform_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per campaign, with inferred conversion events, plus the unknown campaign row."""
    return get_current_rows(Folder(spark, data_dir), CAMPAIGNS)


def conform_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each customer, with normalised attributes and a resolved first campaign."""
    return get_current_rows(Folder(spark, data_dir), CUSTOMERS)


def conform_subscription_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each subscription period. End timestamp and reason are only valid as a pair."""
    return get_current_rows(Folder(spark, data_dir), PERIODS)


def conform_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently ingested version of each payment, with its exact signed amount."""
    return get_current_rows(Folder(spark, data_dir), PAYMENTS)


def conform_campaign_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ad metrics per campaign and date, preferring a complete delivery over an incomplete correction."""
    return get_current_rows(Folder(spark, data_dir), CAMPAIGN_DAILY)


def conform_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each experiment assignment, discarding any exposure that precedes assignment."""
    return get_current_rows(Folder(spark, data_dir), ASSIGNMENTS)
