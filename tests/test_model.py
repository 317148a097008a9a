"""Tests for deduplication and the issue ledger. All rows are synthetic, and some are deliberately corrupted."""

from datetime import date, timedelta

import pytest

from cohortlake.catalog import (
    ASSIGNMENTS,
    CAMPAIGN_DAILY,
    CAMPAIGNS,
    CUSTOMERS,
    PAYMENTS,
    PERIODS,
)
from cohortlake.plans.model.conform import (
    LATEST_DELIVERIES,
    get_current_rows,
    latest_business_date,
)
from cohortlake.plans.model.tables import StagedModel
from cohortlake.plans.quality import ledger
from cohortlake.plans.reporting.cutoff import find_cutoff
from cohortlake.plans.reporting.queries import data_quality_report
from tests.builders import EXTRACTED_AT, staging
from tests.comparison import assert_same_table, rows_of, run_sql


def test_deduplication_orders_by_version_then_extraction_time_then_numeric_raw_id(
    spark,
):
    later_extraction = {"extracted_at": EXTRACTED_AT + timedelta(days=1)}
    records = [
        {
            "customer_id": "1",
            "prospect_key": "newer version",
            "source_updated_at": "2024-01-01T10:00:00Z",
        },
        {
            "customer_id": " 01",
            "prospect_key": "stale",
            "source_updated_at": "2024-01-01T11:00:00+02:00",
        }
        | later_extraction,
        {"customer_id": "1", "prospect_key": "no version"} | later_extraction,
        {"customer_id": "2", "prospect_key": "later extraction"} | later_extraction,
        {"customer_id": "2", "prospect_key": "earlier extraction"},
        {"customer_id": "3", "prospect_key": "nine", "_raw_row_id": "9"},
        {"customer_id": "3", "prospect_key": "ten", "_raw_row_id": "10"},
        {"customer_id": "x", "prospect_key": "keyless"},
    ]
    customers_df = get_current_rows(
        staging(spark, {CUSTOMERS: records}), CUSTOMERS, ["customer_id", "prospect_key"]
    )
    assert rows_of(customers_df) == [
        (1, "newer version"),
        (2, "later extraction"),
        (3, "ten"),
    ]


def test_daily_deduplication_prefers_complete_rows_and_collapses_unknown_campaigns(
    spark,
):
    complete_row = dict.fromkeys(CAMPAIGN_DAILY.fields, "1") | {
        "metric_date": "2024-01-01",
        "ingested_at": "2024-01-02",
    }
    records = [
        complete_row,
        complete_row | {"clicks": "", "_generated_for_date": "2024-02-01"},
        complete_row | {"campaign_id": "8"},
        complete_row | {"campaign_id": "9"},
        complete_row | {"campaign_id": None},
    ]
    tables = staging(
        spark, {CAMPAIGNS: [{"campaign_id": "1"}], CAMPAIGN_DAILY: records}
    )
    assert rows_of(
        get_current_rows(tables, CAMPAIGN_DAILY), "campaign_id", "selected_raw_row_id"
    ) == [(-1, "4"), (1, "1")]
    assert rows_of(ledger.superseded(tables), "raw_row_id", "business_key") == [
        ("2", "2024-01-01|1")
    ]


def test_each_foreign_key_has_its_own_fallback(spark):
    foreign_keys = ["1", "2", "junk", None]
    tables = staging(
        spark,
        {
            CAMPAIGNS: [{"campaign_id": "1"}],
            CUSTOMERS: [
                {"customer_id": str(10**n), "first_campaign_id": key}
                for n, key in enumerate(foreign_keys)
            ],
            ASSIGNMENTS: [
                {"assignment_id": f"a{n}", "campaign_id": key, "customer_id": key}
                for n, key in enumerate(foreign_keys)
            ],
        },
    )
    customers = rows_of(
        get_current_rows(tables, CUSTOMERS), "customer_id", "first_campaign_id"
    )
    assert customers == [(1, 1), (10, -1), (100, None), (1000, None)]
    assignments = rows_of(
        get_current_rows(tables, ASSIGNMENTS),
        "assignment_id",
        "campaign_id",
        "customer_id",
    )
    assert assignments == [
        ("a0", 1, 1),
        ("a1", -1, None),
        ("a2", -1, None),
        ("a3", -1, None),
    ]


def test_conversion_event_is_inferred_only_when_null(spark):
    events = [None, "", "junk", "First_Paid_Start"]
    records = [
        {
            "campaign_id": str(campaign_id),
            "objective": "Acquisition",
            "primary_conversion_event": event,
        }
        for campaign_id, event in enumerate(events, 1)
    ]
    campaigns_df = get_current_rows(
        staging(spark, {CAMPAIGNS: records}),
        CAMPAIGNS,
        ["campaign_id", "primary_conversion_event"],
    )
    assert rows_of(campaigns_df) == [
        (-1, "unknown"),
        (1, "registration"),
        (2, None),
        (3, None),
        (4, "first_paid_start"),
    ]


def test_staged_row_can_have_multiple_issues(spark):
    tables = staging(
        spark,
        {
            CUSTOMERS: [
                {"customer_id": "1", "email": " "},
                {"customer_id": "1", "email": " "},
                {},
            ],
            PERIODS: [{"subscription_period_id": "s", "end_reason": "upgrade"}],
            PAYMENTS: [{"payment_id": "p", "amount": "1.005"}],
            ASSIGNMENTS: [{"assignment_id": "a", "campaign_id": "9" * 41}],
        },
    )
    issues = rows_of(
        ledger.build_issue_ledger(tables),
        "business_key",
        "raw_row_id",
        "issue_code",
        "is_selected_delivery",
    )
    assert issues == [
        ("1", "1", "blank_value", False),
        ("1", "1", "exact_duplicate", False),
        ("1", "1", "superseded_delivery", False),
        ("1", "2", "blank_value", True),
        ("<null>", "3", "missing_value", False),
        ("a", "1", "unknown_reference", True),
        ("p", "1", "invalid_numeric", True),
        ("s", "1", "inconsistent_null_pair", True),
    ]


def test_quality_report_matches_ledger_issue_counts(spark, messy_dir):
    report_df = data_quality_report(spark, messy_dir).filter(
        "first_detected_at <= last_detected_at"
    )
    assert_same_table(
        report_df.drop("first_detected_at", "last_detected_at").toArrow(),
        run_sql("issue_counts", messy_dir),
    )


def test_latest_business_date_is_exact_when_all_latest_rows_are_superseded(spark):
    def make_payment(payment_id, business_date, version):
        return {
            "payment_id": payment_id,
            "_generated_for_date": business_date,
            "ingested_at": version,
        }

    payment_ids = [f"p{i}" for i in range(LATEST_DELIVERIES + 5)]
    records = [
        *(
            make_payment(payment_id, "2030-01-01", "2024-01-01")
            for payment_id in payment_ids
        ),
        *(
            make_payment(payment_id, "2024-01-01", "2024-01-02")
            for payment_id in payment_ids
        ),
        make_payment("other", "2024-03-01", None),
        make_payment(None, "2031-01-01", None),
    ]
    assert latest_business_date(staging(spark, {PAYMENTS: records}), PAYMENTS) == date(
        2024, 3, 1
    )


def test_cutoff_is_limited_by_most_delayed_source(spark):
    records_by_table = {
        CAMPAIGNS: [{"campaign_id": "1", "_generated_for_date": "2020-01-01"}],
        CUSTOMERS: [{"customer_id": "1", "_generated_for_date": "2024-05-09"}],
        PAYMENTS: [{"payment_id": "p", "_generated_for_date": "2024-05-07"}],
    }
    assert find_cutoff(
        StagedModel(spark, staging(spark, records_by_table))
    ).data_through_date == date(2024, 5, 7)
