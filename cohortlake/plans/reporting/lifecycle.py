"""Customer lifecycle reports: paid acquisition, plan changes, churn and reactivation.

No step joins a customer's months to their periods. Instead, each period is exploded into the months it
overlaps and then aggregated, so an account with millions of periods is combined map-side.
"""

from pyspark.sql import DataFrame

from cohortlake.catalog import SEGMENTS, UNKNOWN_CAMPAIGN_ID
from cohortlake.functions.amounts import safe_divide, total
from cohortlake.functions.calendar import (
    days_between,
    truncate_to_month,
    month_sequence,
)
from cohortlake.functions.expressions import first_matching_name, aliased_columns
from cohortlake.operators.joins import union_by_name
from cohortlake.operators.ordered import nearest_non_null, with_following
from cohortlake.operators.ranking import first_per_key
from cohortlake.plans.reporting.cutoff import Cutoff
from cohortlake.plans.reporting.periods import (
    PERIOD_ORDER,
    PRECEDENCE,
    is_active_at,
    filter_paid_periods,
)

# Attribution columns for acquisition reports, with defaults for a missing channel or first campaign.
ATTRIBUTION = {
    "initial_acquisition_channel": "coalesce(initial_acquisition_channel, 'Unknown/Unattributed')",
    "first_campaign_id": f"coalesce(first_campaign_id, {UNKNOWN_CAMPAIGN_ID})",
}

# Customer attributes denormalized into the published monthly state for grouping.
STATE_ATTRIBUTES = ("first_paid_at", "initial_paid_plan_id", *SEGMENTS)

# Tenure bands and the first month number of each.
TENURE_BANDS = {"0-2 months": 0, "3-5 months": 3, "6-11 months": 6, "12+ months": 12}


def build_paid_cohort(periods: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the first paid period, cohort month and attributes of each customer who ever paid."""
    first_paid_periods = first_per_key(
        filter_paid_periods(periods),
        ["customer_id"],
        "started_at NULLS LAST, subscription_period_id",
    )
    return first_paid_periods.join(customers, "customer_id", "left").selectExpr(
        "customer_id",
        "subscription_period_id AS first_paid_subscription_period_id",
        "plan_id AS initial_paid_plan_id",
        "started_at AS first_paid_at",
        f"{truncate_to_month('started_at')} AS paid_cohort_month",
        "signup_timestamp",
        *SEGMENTS,
    )


def new_paid_customers(cohort: DataFrame, *extra_group_columns: str) -> DataFrame:
    """Count new paid customers by month, acquisition channel, first campaign, first plan and any extra columns."""
    grouped = cohort.groupBy(
        *aliased_columns(month_start="paid_cohort_month", **ATTRIBUTION),
        "initial_paid_plan_id",
        *extra_group_columns,
    )
    return grouped.agg(*aliased_columns(new_paid_customers="count(*)"))


def successions(periods: DataFrame) -> DataFrame:
    """Return periods that have a customer and a start, with the customer's following period, if any, in ``next``."""
    history = periods.filter("customer_id IS NOT NULL AND started_at IS NOT NULL").drop(
        "monthly_price", "monthly_cost"
    )
    next_period = nearest_non_null(
        "struct(subscription_period_id, plan_id, is_paid_plan, started_at)"
    )
    return with_following(history, "customer_id", PERIOD_ORDER, next=next_period)


def reactivations(periods_with_next: DataFrame) -> DataFrame:
    """Return one row per paid period that follows a cancellation after a gap."""
    is_reactivation = "end_reason = 'cancellation' AND next.is_paid_plan AND next.started_at > ended_at"
    return periods_with_next.filter(is_reactivation).selectExpr(
        "next.subscription_period_id",
        "customer_id",
        "next.plan_id",
        "next.started_at AS reactivated_at",
        "subscription_period_id AS previous_subscription_period_id",
        "ended_at AS cancelled_at",
        f"{days_between('ended_at', 'next.started_at')} AS gap_days",
    )


def count_plan_transitions(periods_with_next: DataFrame) -> DataFrame:
    """Count ended periods by month, end reason, old plan and the new plan, if one starts at the same instant."""
    is_continued = "next.started_at <=> ended_at"
    return (
        periods_with_next.filter("ended_at IS NOT NULL")
        .groupBy(
            *aliased_columns(
                month_start=truncate_to_month("ended_at"),
                end_reason="end_reason",
                from_plan_id="plan_id",
                is_continued=is_continued,
                to_plan_id=f"IF({is_continued}, next.plan_id, NULL)",
            )
        )
        .agg(
            *aliased_columns(
                transitions="count(*)", customers="count(DISTINCT customer_id)"
            )
        )
    )


def compute_reactivation_rate(
    periods_with_next: DataFrame, cutoff: Cutoff
) -> DataFrame:
    """Compute each month's ratio of reactivations to customers in a cancelled state at the start of the month."""
    # A cancelled period makes its customer eligible from the first month start that is after the period's
    # start and at or after its end, through the month in which the next period starts.
    first_eligible_month = (
        "add_months("
        + truncate_to_month("greatest(started_at, ended_at - INTERVAL 1 MICROSECOND)")
        + ", 1)"
    )
    next_period_month = truncate_to_month("next.started_at")
    eligible_months = (
        periods_with_next.filter(
            f"end_reason = 'cancellation' AND {first_eligible_month} <= {cutoff.month}"
        ).selectExpr(
            "*",
            f"explode({month_sequence(first_eligible_month, f'least({next_period_month}, {cutoff.month})')}) AS month_start",
        )
        # Only that last month can have a reactivation. Null the customer ID elsewhere so rows combine before the shuffle.
        .selectExpr(
            "month_start",
            f"IF(month_start = {next_period_month}, customer_id, NULL) AS customer_id",
            "1 AS eligible",
        )
    )
    reactivation_events = reactivations(periods_with_next).selectExpr(
        f"{truncate_to_month('reactivated_at')} AS month_start",
        "customer_id",
        "1 AS returns",
    )
    return (
        union_by_name([eligible_months, reactivation_events])
        .groupBy("month_start", "customer_id")
        .agg(*aliased_columns(eligible="count(eligible)", returns="count(returns)"))
        .groupBy(
            "month_start",
            *aliased_columns(is_complete_month=cutoff.completes("month_start")),
        )
        .agg(
            *aliased_columns(
                eligible_customers="sum(eligible)",
                reactivations="sum(returns)",
                returned_customers="count_if(eligible > 0 AND returns > 0)",
                reactivation_rate=safe_divide("sum(returns)", "sum(eligible)"),
            )
        )
        .filter("eligible_customers > 0")
    )


def _explode_period_months(periods: DataFrame, cutoff: Cutoff) -> DataFrame:
    """Explode paid periods into months through the cutoff month, with opening state, closing state and end event."""
    end_month = truncate_to_month("ended_at")
    # A period whose start is null or later than its end still needs a row for its end month.
    months = month_sequence(
        f"least({truncate_to_month('started_at')}, {end_month})",
        f"least({end_month}, {cutoff.month})",
    )
    closing_boundary = (
        f"least(CAST(add_months(month_start, 1) AS TIMESTAMP), {cutoff.instant})"
    )
    # A period that ends exactly on the boundary counts in this month's closing state, not the next month's opening state.
    is_active_at_close = f"started_at < {closing_boundary} AND (ended_at IS NULL OR ended_at >= {closing_boundary})"
    candidate_period = f"struct({PRECEDENCE}, plan_id)"
    return (
        filter_paid_periods(periods)
        .selectExpr("*", f"explode({months}) AS month_start")
        .selectExpr(
            "customer_id",
            "month_start",
            f"IF({is_active_at('CAST(month_start AS TIMESTAMP)')}, {candidate_period}, NULL) AS opening",
            f"IF({is_active_at_close}, {candidate_period}, NULL) AS closing",
            f"IF({end_month} = month_start, end_reason, NULL) AS event",
        )
    )


def build_monthly_state(
    cohort: DataFrame, periods: DataFrame, reactivations: DataFrame, cutoff: Cutoff
) -> DataFrame:
    """Return each paid customer's state and attributes for every month from their cohort month through the cutoff."""
    attributes = ("paid_cohort_month", *STATE_ATTRIBUTES)
    month_spine = cohort.selectExpr(
        "customer_id",
        f"explode({month_sequence('paid_cohort_month', cutoff.month)}) AS month_start",
        *attributes,
    )
    reactivation_events = reactivations.selectExpr(
        "customer_id",
        f"{truncate_to_month('reactivated_at')} AS month_start",
        "'reactivation' AS event",
    )
    customer_months = (
        union_by_name(
            [month_spine, _explode_period_months(periods, cutoff), reactivation_events]
        )
        .groupBy("customer_id", "month_start")
        .agg(
            *aliased_columns(
                **{attribute: f"max({attribute})" for attribute in attributes},
                opening="min(opening)",
                closing="min(closing)",
                exits="count_if(event IN ('cancellation', 'move to free'))",
                upgrade_events="count_if(event = 'upgrade')",
                downgrade_events="count_if(event = 'downgrade')",
                reactivation_events="count_if(event = 'reactivation')",
            )
        )
        .filter("paid_cohort_month IS NOT NULL")
    )
    tenure_months = "(year(month_start) - year(paid_cohort_month)) * 12 + month(month_start) - month(paid_cohort_month)"
    tenure_band = first_matching_name(
        {
            name: f"{tenure_months} >= {min_months}"
            for name, min_months in reversed(TENURE_BANDS.items())
        }
    )
    return customer_months.selectExpr(
        "customer_id",
        "month_start",
        "paid_cohort_month",
        "opening.subscription_period_id AS opening_subscription_period_id",
        "opening.plan_id AS opening_plan_id",
        "closing.plan_id AS closing_plan_id",
        "opening IS NOT NULL AS is_opening_paid_customer",
        "closing IS NOT NULL AS is_closing_paid_customer",
        "opening IS NOT NULL AND exits > 0 AS churned_opening_customer",
        "upgrade_events",
        "downgrade_events",
        "reactivation_events",
        f"{cutoff.completes('month_start')} AS is_complete_month",
        f"{tenure_months} AS paid_tenure_month_number",
        f"{tenure_band} AS paid_tenure_band",
        *STATE_ATTRIBUTES,
    )


def compute_paid_movement(monthly_state: DataFrame) -> DataFrame:
    """Aggregate opening and closing paid customers, churn, plan changes and reactivations.

    Results are grouped by month, opening plan, cohort and segment.
    """
    return (
        monthly_state.groupBy(
            "month_start",
            "is_complete_month",
            "opening_plan_id",
            "paid_cohort_month",
            *SEGMENTS,
            "paid_tenure_band",
        )
        .agg(
            *aliased_columns(
                opening_paid_customers="count_if(is_opening_paid_customer)",
                churned_paid_customers="count_if(churned_opening_customer)",
                upgrade_events=total("upgrade_events"),
                downgrade_events=total("downgrade_events"),
                reactivation_events=total("reactivation_events"),
                closing_paid_customers="count_if(is_closing_paid_customer)",
            )
        )
        .selectExpr(
            "*",
            f"{safe_divide('churned_paid_customers', 'opening_paid_customers')} AS paid_churn_rate",
        )
    )
