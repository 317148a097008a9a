"""Entry points that run each stream over a data folder until all available files are processed.

Each creates a new store under ``spark.checkpoint.dir`` and returns the stream's final state.
"""

from pyspark.sql import DataFrame, SparkSession

from cohortlake.catalog import (
    ARCHIVE,
    ASSIGNMENTS,
    CAMPAIGN_DAILY,
    CUSTOMERS,
    DAILY_TABLES,
    PAYMENTS,
    PERIODS,
)
from cohortlake.sources.folder import Folder
from cohortlake.sources.scratch import scratch_path
from cohortlake.sources.store import TableStore
from cohortlake.streaming import billing, monitor, pages, periods, signups, spend


def _open_folder_and_store(
    spark: SparkSession, data_dir: str
) -> tuple[Folder, TableStore]:
    return Folder(spark, data_dir), TableStore(spark, scratch_path(spark, "stream"))


def stream_page_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archive into empty staging tables, rejecting invalid objects. Return one summary row per table."""
    folder, store = _open_folder_and_store(spark, data_dir)
    pages.ingest_pages(folder.stream(ARCHIVE), store).awaitTermination()
    return pages.ingest_summary(store)


def stream_subscription_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream period deliveries into a table of current periods."""
    folder, store = _open_folder_and_store(spark, data_dir)
    periods.maintain_periods(
        folder.stream(PERIODS.staging_name), folder, store
    ).awaitTermination()
    return periods.current_periods(store)


def stream_campaign_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream daily ad metrics into monthly totals per campaign, with corrections replacing earlier values."""
    folder, store = _open_folder_and_store(spark, data_dir)
    spend.maintain_spend(
        folder.stream(CAMPAIGN_DAILY.staging_name), folder, store
    ).awaitTermination()
    return spend.monthly_totals(store)


def stream_payment_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream payments and return the latest billing status of each subscription period."""
    folder, store = _open_folder_and_store(spark, data_dir)
    billing.maintain_billing(
        folder.stream(PAYMENTS.staging_name), folder, store
    ).awaitTermination()
    return billing.latest_bills(store)


def stream_signup_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream assignments and customers into a feed of signups within 30 days of an assignment."""
    folder, store = _open_folder_and_store(spark, data_dir)
    assignments = folder.stream(ASSIGNMENTS.staging_name)
    customers = folder.stream(CUSTOMERS.staging_name)
    signups.feed_signups(assignments, customers, store).awaitTermination()
    return signups.signup_feed(store)


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the five daily tables into counts of deliveries and invalid values per business date."""
    folder, store = _open_folder_and_store(spark, data_dir)
    streams = {table: folder.stream(table.staging_name) for table in DAILY_TABLES}
    monitor.monitor_quality(streams, folder, store).awaitTermination()
    return monitor.delivery_counts(store)
