"""Subscription periods enriched with plan terms, the base dataset for most reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from cohortlake.catalog import PAYMENTS, PERIODS, PLANS
from cohortlake.plans.model.tables import Model

# Sort order of a customer's periods.
PERIOD_ORDER = ("started_at", "subscription_period_id")

# Sort key for overlapping periods: the minimum is the latest start, with ties broken by the smallest ID.
PRECEDENCE = "-unix_micros(started_at) AS age, subscription_period_id"


def is_active_at(timestamp_expr: str) -> str:
    """Return a SQL predicate that is true if a period is active at the given timestamp."""
    return f"(started_at <= {timestamp_expr} AND (ended_at IS NULL OR ended_at > {timestamp_expr}))"


def get_plan_terms(model: Model) -> DataFrame:
    """Return each plan's price, cost and paid flag. A 16-bit key and fixed-width columns bound the broadcast size."""
    return broadcast(
        model.rows(
            PLANS,
            "plan_id",
            "monthly_price",
            "estimated_monthly_variable_cost",
            "is_paid_plan",
        )
    )


def get_priced_periods(model: Model) -> DataFrame:
    """Return every current period with its plan's terms, which are null if no plan matches."""
    return model.rows(
        PERIODS,
        "subscription_period_id",
        "customer_id",
        "plan_id",
        "period_start_timestamp",
        "period_end_timestamp",
        "end_reason",
        "monthly_price",
        "estimated_monthly_variable_cost",
        "is_paid_plan",
        plan_id=get_plan_terms(model),
    ).withColumnsRenamed(
        {
            "period_start_timestamp": "started_at",
            "period_end_timestamp": "ended_at",
            "estimated_monthly_variable_cost": "monthly_cost",
        }
    )


def filter_paid_periods(periods: DataFrame) -> DataFrame:
    """Return the periods that have a paid plan and a non-null customer ID."""
    return periods.filter("is_paid_plan AND customer_id IS NOT NULL")


def get_priced_payments(model: Model, periods: DataFrame) -> DataFrame:
    """Return every current payment with the plan and list price of its period."""
    period_prices = periods.select("subscription_period_id", "plan_id", "monthly_price")
    return model.rows(
        PAYMENTS,
        *PAYMENTS.fields,
        "plan_id",
        "monthly_price",
        subscription_period_id=period_prices,
    )
