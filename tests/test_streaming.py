"""Tests that final streaming results are independent of arrival order, batching and restarts."""

import json
import os
import time
from datetime import date, timedelta
from random import Random

import pyarrow.parquet as pq
import pytest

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
from cohortlake.sources.store import TableStore
from cohortlake.streaming import billing, monitor, pages, periods, signups, spend
from tests.builders import to_arrow, make_staged_rows, staging, write_folder
from tests.comparison import assert_same_table, rows_of, run_sql


def ingest(objects, parents, store):
    return pages.ingest_pages(objects, store)


def feed(assignments, customers, parents, store):
    return signups.feed_signups(assignments, customers, store)


def watch(*arguments):
    *streams, parents, store = arguments
    return monitor.monitor_quality(dict(zip(DAILY_TABLES, streams)), parents, store)


# Each case is (input tables, function that starts the query, function that reads its result).
STREAM_CASES = {
    "stream_page_ingest": ([ARCHIVE], ingest, pages.ingest_summary),
    "stream_subscription_upsert": (
        [PERIODS.staging_name],
        periods.maintain_periods,
        periods.current_periods,
    ),
    "stream_campaign_spend": (
        [CAMPAIGN_DAILY.staging_name],
        spend.maintain_spend,
        spend.monthly_totals,
    ),
    "stream_payment_recovery": (
        [PAYMENTS.staging_name],
        billing.maintain_billing,
        billing.latest_bills,
    ),
    "stream_signup_conversions": (
        [ASSIGNMENTS.staging_name, CUSTOMERS.staging_name],
        feed,
        signups.signup_feed,
    ),
    "stream_quality_monitor": (
        [table.staging_name for table in DAILY_TABLES],
        watch,
        monitor.delivery_counts,
    ),
}


def write_backdated_file(input_dir, table_name, rows):
    """Write a Parquet file with a modification time 30 days earlier than the previous file's."""
    table_dir = input_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    file_path = table_dir / f"part-{file_index}.parquet"
    mtime = time.time() - file_index * timedelta(days=30).total_seconds()
    pq.write_table(to_arrow(table_name, rows), file_path)
    os.utime(file_path, (mtime, mtime))


def test_payment_correction_reassigns_bill_to_new_period(spark, store, tmp_path):
    parents = staging(
        spark,
        {
            PERIODS: [
                {"subscription_period_id": "wrong"},
                {"subscription_period_id": "right"},
            ]
        },
    )
    payment = {
        "payment_id": "p",
        "payment_type": "initial",
        "payment_status": "succeeded",
    }
    for sequence_number, period_id in enumerate(["wrong", "right"], 1):
        write_backdated_file(
            tmp_path,
            PAYMENTS.staging_name,
            make_staged_rows(
                [payment | {"subscription_period_id": period_id}], sequence_number
            ),
        )
        billing.maintain_billing(
            Folder(spark, tmp_path).stream(PAYMENTS.staging_name), parents, store
        ).awaitTermination()
        assert rows_of(
            billing.latest_bills(store), "subscription_period_id", "billing_status"
        ) == [(period_id, "paid")]


def test_hot_keys_across_multiple_batches_match_reference_sql(
    spark_with_tiny_blocks, tmp_path
):
    session, rng = spark_with_tiny_blocks, Random(3)

    def generate_random_date():
        return str(date(2024, 1, 1) + timedelta(days=rng.randrange(120)))

    hot_key_fields = {
        "prospect_key": "hot",
        "campaign_id": "7",
        "_generated_for_date": "2024-05-01",
    }
    assignments = [
        hot_key_fields
        | {"assignment_id": f"a{index}", "assigned_at": generate_random_date()}
        for index in range(300)
    ]
    customers = [
        hot_key_fields
        | {"customer_id": str(index), "signup_timestamp": generate_random_date()}
        for index in range(1, 91)
    ]
    tables = {
        ASSIGNMENTS.staging_name: make_staged_rows(assignments),
        CUSTOMERS.staging_name: make_staged_rows(customers),
    }
    stream_source = Folder(session, tmp_path / "inbox")
    signup_store = TableStore(session, tmp_path / "feeds")
    monitor_store = TableStore(session, tmp_path / "counts")
    full_dataset_dir = write_folder(tmp_path / "whole", tables)
    for batch_index in range(3):
        for table_name, rows in tables.items():
            write_backdated_file(tmp_path / "inbox", table_name, rows[batch_index::3])
        streams = {
            table: stream_source.stream(table.staging_name)
            for table in (ASSIGNMENTS, CUSTOMERS)
        }
        signups.feed_signups(*streams.values(), signup_store).awaitTermination()
        monitor.monitor_quality(
            streams, Folder(session, full_dataset_dir), monitor_store
        ).awaitTermination()
    assert_same_table(
        signups.signup_feed(signup_store).toArrow(),
        run_sql("stream_signup_conversions", full_dataset_dir),
    )
    assert_same_table(
        monitor.delivery_counts(monitor_store).toArrow(),
        run_sql("stream_quality_monitor", full_dataset_dir),
    )
