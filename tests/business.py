"""A synthetic business dataset small enough to calculate the expected metrics by hand."""

from cohortlake.catalog import (
    ASSIGNMENTS,
    CAMPAIGN_DAILY,
    CAMPAIGNS,
    CUSTOMERS,
    PAYMENTS,
    PERIODS,
    PLANS,
)
from cohortlake.plans.model.tables import StagedModel
from cohortlake.plans.reporting.datasets import Reporting
from tests.builders import staging

FREE, BASIC, PREMIUM, UNPRICED = 1, 2, 3, 4


def make_period(
    customer_id, plan_id, start, end=None, end_reason="cancellation", period_id=None
):
    values = (period_id, str(customer_id), str(plan_id), start, end, end and end_reason)
    return dict(zip(PERIODS.fields, values))


def make_payment(
    payment_type, status, timestamp, amount="20", attempt=None, period_key="s0"
):
    return dict(
        zip(
            PAYMENTS.fields,
            (None, period_key, "1", timestamp, amount, payment_type, status, attempt),
        )
    )


def make_assignment(prospect_id, assigned_at, arm="treatment", campaign="1"):
    return dict(
        zip(
            ASSIGNMENTS.fields,
            (None, campaign, "2024_Q1", f"p{prospect_id}", None, arm, assigned_at),
        )
    )


def make_campaign_day(metric_date, spend, clicks="10", campaign="1"):
    return dict(
        zip(CAMPAIGN_DAILY.fields, (metric_date, campaign, "100", clicks, spend, "2"))
    )


def numbered(rows, id_column, prefix):
    return [
        row | {id_column: row[id_column] or f"{prefix}{index}"}
        for index, row in enumerate(rows)
    ]


def build_business(
    spark, periods=(), payments=(), assignments=(), days=(), through="2024-04-15"
):
    """Build reporting datasets for four plans, two campaigns, and 70 customers who signed up on 10 January 2024."""
    plans = [
        ("1", "Free", "0", "3.10", None, "0", "false"),
        ("2", "Basic", "20", "6.20", None, "0", "true"),
    ]
    plans += [
        ("3", "Premium", "50", "0.01", None, "0", "true"),
        ("4", "Custom", "ask us", "1", None, "0", "true"),
    ]
    customers = [
        {
            "customer_id": str(customer_id),
            "prospect_key": f"p{customer_id}",
            "signup_timestamp": "2024-01-10",
            "initial_acquisition_channel": "organic" if customer_id <= 30 else None,
            "state": "CA" if customer_id % 2 else "NY",
            "experience_level": "beginner" if customer_id <= 2 else "advanced",
            "_generated_for_date": through,
        }
        for customer_id in range(1, 71)
    ]
    campaign_defaults = {"objective": "acquisition", "default_treatment_share": "0.5"}
    deliveries = {
        PLANS: [dict(zip(PLANS.fields, plan)) for plan in plans],
        CAMPAIGNS: [
            {"campaign_id": "1", "primary_conversion_event": "registration"}
            | campaign_defaults,
            {"campaign_id": "2", "primary_conversion_event": "first_paid_start"}
            | campaign_defaults,
        ],
        CUSTOMERS: customers,
        PERIODS: numbered(periods, "subscription_period_id", "s"),
        PAYMENTS: numbered(payments, "payment_id", "y"),
        ASSIGNMENTS: numbered(assignments, "assignment_id", "a"),
        CAMPAIGN_DAILY: days,
    }
    return Reporting(StagedModel(spark, staging(spark, deliveries)), stored=["periods"])
