"""Audit and profiling tests on synthetic rows with hand-computed results. Some text is deliberately corrupted."""

import json
from datetime import date
from decimal import Decimal

from cohortlake.catalog import ARCHIVE, CUSTOMERS, MANIFEST, PAYMENTS, PLANS
from cohortlake.plans.archive import queries as archive
from cohortlake.plans.quality import assumptions
from cohortlake.plans.quality import queries as quality
from cohortlake.plans.reporting.payments import audit_billing_cycles, reconcile_payments
from cohortlake.plans.reporting.reconcile import reconcile_details
from tests.builders import (
    make_archived_run,
    page,
    run_id,
    make_source_row,
    make_staged_rows,
    write_folder,
)
from tests.business import BASIC, FREE, make_assignment, make_payment, make_period
from tests.comparison import rows_of

JANUARY, FEBRUARY, MARCH, APRIL = (date(2024, month, 1) for month in range(1, 5))


def test_staging_profiles_distinguish_duplicates_corrections_blanks_and_invalid_values(
    spark, tmp_path
):
    base_payment = {
        "payment_id": "a",
        "customer_id": "1",
        "amount": "5",
        "payment_type": "retry",
    }
    payments = [
        base_payment,
        base_payment,
        base_payment
        | {
            "payment_id": " a",
            "customer_id": "02",
            "amount": "5.005",
            "payment_type": " RETRY",
        },
        {"payment_id": "b", "customer_id": "2 ", "payment_type": "  "},
        {"payment_id": "", "customer_id": "two"},
        {},
    ]
    tables = {
        PAYMENTS.staging_name: make_staged_rows(payments),
        CUSTOMERS.staging_name: make_staged_rows([{"customer_id": "1"}]),
    }
    folder = write_folder(tmp_path, tables)

    def collect_payment_rows(query):
        rows = rows_of(query(spark, folder).filter("source_table = 'fact_payment'"))
        return [row[1:] for row in rows]

    assert collect_payment_rows(quality.staging_delivery_profile) == [
        (6, 2, 2, 2, 1, 1, 3)
    ]
    assert ("payment_type", 6, 2, 1, 2, 1, 6) in collect_payment_rows(
        quality.staging_column_profile
    )
    assert collect_payment_rows(quality.unmatched_reference_audit) == [
        ("customer_id", 6, 1, 1, 2, 2, 1),
        ("subscription_period_id", 6, 6, 0, 0, 0, 0),
    ]
    assert collect_payment_rows(quality.unreadable_value_issues) == [
        ("3", "a", "amount", "invalid_numeric", "5.005", True, "page", "run"),
        ("5", "", "customer_id", "invalid_numeric", "two", False, "page", "run"),
    ]


def test_history_checks_consider_all_earlier_periods(business):
    periods = [
        make_period(1, BASIC, "2024-01-01", "2024-04-01"),
        make_period(1, FREE, "2024-01-10", "2024-01-20", "upgrade"),
        make_period(1, BASIC, "2024-02-01", "2024-02-05", "downgrade"),
        make_period(1, BASIC, "2024-02-05", "2024-01-05"),
        make_period(1, BASIC, "2024-04-01"),
    ]
    assert rows_of(
        assumptions.find_history_issues(business(periods).model),
        "subscription_period_id",
        "finding",
    ) == [
        ("s1", "no_successor"),
        ("s1", "overlap"),
        ("s2", "overlap"),
        ("s3", "ends_before_start"),
    ]


def test_experiment_integrity_counts_distinct_prospects(business):
    prospect_arms = [
        (1, "treatment"),
        (1, "holdout"),
        (2, "treatment"),
        (2, "treatment"),
        (3, None),
    ]
    assignments = [
        make_assignment(prospect, "2024-01-05", arm) for prospect, arm in prospect_arms
    ]
    assignments += [
        make_assignment(3, "2024-01-05", campaign="2"),
        make_assignment(0, "2024-01-05") | {"prospect_key": None},
    ]
    assert rows_of(
        assumptions.check_experiment_integrity(business(assignments=assignments).model)
    ) == [
        (1, "2024_Q1", 6, 1, 3, 2, 1, 1, 0.8, Decimal("0.5")),
        (2, "2024_Q1", 1, 0, 1, 0, 0, 1, 1.0, Decimal("0.5")),
    ]


def test_price_conformity_uses_list_amount_per_payment_type(business):
    amounts = [
        ("renewal", "20"),
        ("renewal", "15"),
        ("renewal", None),
        ("refund", "-20"),
        ("refund", None),
    ]
    amounts.append((None, "3"))
    payments = [
        make_payment(payment_type, "succeeded", "2024-01-05", amount)
        for payment_type, amount in amounts
    ]
    reporting = business(
        [make_period(1, BASIC, "2024-01-01")],
        [*payments, make_payment("renewal", "failed", "2024-01-05")],
    )
    assert rows_of(assumptions.check_price_conformity(reporting.model)) == [
        (BASIC, "refund", 2, 1, 1, 0, 0, -20, -20),
        (BASIC, "renewal", 3, 1, 1, 1, 0, 35, 20),
        (BASIC, None, 1, 0, 0, 0, 1, 3, 0),
    ]


def test_each_staged_payment_has_one_disposition_per_path(business):
    payments = [
        make_payment("retry", "succeeded", "2024-01-01", "1"),
        make_payment("initial", "failed", "2024-01-31", "2"),
        make_payment("retry", "succeeded", "2024-01-20", "4")
        | {"payment_id": "corrected"},
        make_payment("retry", "succeeded", "2024-02-01", None)
        | {"payment_id": "corrected"},
        make_payment("refund", "succeeded", "2024-02-02", "-8", period_key="unknown"),
    ]
    reporting = business([make_period(1, BASIC, "2024-01-01")], payments)
    assert rows_of(
        reconcile_payments(
            reporting.model.tables[PAYMENTS.staging_name], reporting.payments
        )
    ) == [
        ("recovery", "failed_episode", JANUARY, 1, 0, 2),
        ("recovery", "failed_episode", FEBRUARY, 1, 1, 0),
        ("recovery", "not_a_charge", FEBRUARY, 1, 0, -8),
        ("recovery", "orphan_retry", JANUARY, 1, 0, 1),
        ("recovery", "superseded", JANUARY, 1, 0, 4),
        ("revenue", "no_period", FEBRUARY, 1, 0, -8),
        ("revenue", "not_succeeded", JANUARY, 1, 0, 2),
        ("revenue", "reported", JANUARY, 1, 0, 1),
        ("revenue", "reported", FEBRUARY, 1, 1, 0),
        ("revenue", "superseded", JANUARY, 1, 0, 4),
    ]


def test_billing_cycles_are_anchored_to_period_start(business):
    payments = [
        make_payment("initial", "succeeded", "2024-01-31"),
        make_payment("retry", "succeeded", "2024-02-28 23:59:59", None),
        make_payment("renewal", "failed", "2024-02-29"),
        make_payment("refund", "succeeded", "2024-03-31", "-20"),
        make_payment("renewal", "succeeded", "2024-05-30", "15"),
    ]
    reporting = business(
        [make_period(1, BASIC, "2024-01-31", "2024-05-31")],
        payments,
        through="2024-08-01",
    )
    assert rows_of(
        audit_billing_cycles(reporting.periods, reporting.payments, reporting.cutoff)
    ) == [
        (JANUARY, BASIC, "charged_repeatedly", 1, 20, 20),
        (FEBRUARY, BASIC, "unpaid", 1, 20, 0),
        (MARCH, BASIC, "unbilled", 1, 20, 0),
        (APRIL, BASIC, "paid", 1, 20, 15),
    ]


def test_missing_page_breaks_cursor_continuity(spark, tmp_path):
    run = make_archived_run(
        1, {PLANS: [[make_source_row(PLANS, raw_row_id)] for raw_row_id in range(4)]}
    )
    del run[ARCHIVE][3], run[ARCHIVE][1]
    gaps_df = archive.run_cursor_check(spark, write_folder(tmp_path, run)).filter(
        "NOT is_continuous"
    )
    assert rows_of(gaps_df) == [
        ("incremental", run_id(1), "dim_plan", 2, 0, 1, 1, 0, 3, False, False)
    ]


def test_replay_audit_compares_each_row_with_staging(spark, tmp_path):
    rows = [
        make_source_row(PLANS, 1),
        make_source_row(PLANS, 1),
        make_source_row(PLANS, 2, plan_name=""),
        make_source_row(PLANS, 9),
    ]
    key, document = page(PLANS, rows)
    tables = {
        ARCHIVE: [{"source_s3_key": key, "body": json.dumps(document)}],
        MANIFEST: [{"source_s3_key": "older", "table_name": "dim_plan"}],
        PLANS.staging_name: make_staged_rows(
            [{"source_s3_key": key}, {"source_s3_key": "older"}, {"source_s3_key": key}]
        ),
    }
    assert rows_of(
        archive.archive_replay_audit(spark, write_folder(tmp_path, tables))
    ) == [
        ("older", "dim_plan", True, "gone", None, None, None, None, None),
        (key, "dim_plan", False, "valid", 2, 1, 1, 1, None),
    ]
