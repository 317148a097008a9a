"""Conversion and value outcomes of experiment assignments.

Joining a customer's assignments to their payments and periods would be quadratic for a large account.
Instead, all three are unioned into one event timeline per customer. A single ordered pass computes reverse
running totals, and a window's value is the difference between the totals at its start and end.
"""

from pyspark.sql import DataFrame

from cohortlake.catalog import ASSIGNMENTS, CAMPAIGNS, CUSTOMERS
from cohortlake.functions.amounts import from_cents, to_cents, divide_half_up
from cohortlake.functions.calendar import TICKS_PER_MONTH, to_month_ticks, quarter_start
from cohortlake.functions.expressions import aliased_columns
from cohortlake.operators.bloom import lookup_rare
from cohortlake.operators.joins import lookup_optional, union_by_name
from cohortlake.operators.ordered import running_min, running_sum, with_following
from cohortlake.operators.ranking import first_per_key
from cohortlake.plans.model.tables import Model, PublishedModel
from cohortlake.plans.reporting.cutoff import Cutoff
from cohortlake.plans.reporting.periods import filter_paid_periods
from cohortlake.plans.reporting.value import get_served_periods, filter_settled_payments

CONVERSION_DAYS = 30
VALUE_DAYS = 90
WINDOW_COLUMNS = (
    "measurement_window_start",
    "measurement_window_end_exclusive",
    "is_measurement_window_final_30d",
    "is_measurement_window_final_90d",
)

_CONVERSION_WINDOW_END = f"assigned_at + INTERVAL {CONVERSION_DAYS} DAYS"
_VALUE_WINDOW_END = f"assigned_at + INTERVAL {VALUE_DAYS} DAYS"
_ASSIGNMENT_COLUMNS = (
    "assignment_id",
    "campaign_id",
    "measurement_window_id",
    "assignment_arm",
    "assigned_at",
)

# Window boundaries sort before events with the same timestamp, so windows are start-inclusive and end-exclusive.
_TIMELINE_ORDER = ("at", "assignment_id IS NULL", "tiebreak")
_NEXT_PAID_START = running_min("IF(starts_paying, at, NULL)")


def window_is_final(days: int, cutoff: Cutoff) -> str:
    """Return a SQL predicate that is true once the quarter's last possible assignment has been observed for ``days``."""
    return f"date_add(add_months({quarter_start('measurement_window_id')}, 3), {days - 1}) <= {cutoff.day}"


def window_column_exprs(cutoff: Cutoff) -> list[str]:
    """Return SQL expressions that derive ``WINDOW_COLUMNS`` from ``measurement_window_id``."""
    window_start = quarter_start("measurement_window_id")
    is_final_exprs = (
        window_is_final(days, cutoff) for days in (CONVERSION_DAYS, VALUE_DAYS)
    )
    exprs = (window_start, f"add_months({window_start}, 3)", *is_final_exprs)
    return [
        f"{expr} AS {name}" for name, expr in zip(WINDOW_COLUMNS, exprs, strict=True)
    ]


def link_assignments(model: Model) -> DataFrame:
    """Enrich each assignment with its campaign's conversion event and its resolved customer ID.

    Most people are assigned before they register, so customers are also looked up by prospect key. The
    registration time comes only from that lookup.
    """
    assignments = model.rows(
        ASSIGNMENTS,
        *_ASSIGNMENT_COLUMNS,
        "prospect_key",
        "customer_id",
        "first_exposed_at",
        "primary_conversion_event",
        campaign_id=model.rows(CAMPAIGNS, "campaign_id", "primary_conversion_event"),
    )
    registered_prospects = first_per_key(
        model.rows(CUSTOMERS, "prospect_key", "customer_id", "signup_timestamp").filter(
            "prospect_key IS NOT NULL"
        ),
        ["prospect_key"],
        "signup_timestamp NULLS LAST, customer_id",
    ).withColumnRenamed("customer_id", "registered_as")
    # Most prospects never register. Excluding them from the join takes a second scan, which is cheap on a published model.
    lookup_fn = lookup_rare if isinstance(model, PublishedModel) else lookup_optional
    return lookup_fn(
        assignments, registered_prospects, "prospect_key", "assignment_id"
    ).selectExpr(
        *_ASSIGNMENT_COLUMNS,
        "first_exposed_at IS NOT NULL AS was_exposed",
        "coalesce(customer_id, registered_as) AS customer_id",
        "primary_conversion_event",
        "signup_timestamp AS registered_at",
    )


def _get_paid_starts(periods: DataFrame) -> DataFrame:
    return (
        filter_paid_periods(periods)
        .filter("started_at IS NOT NULL")
        .selectExpr(
            "customer_id",
            "started_at AS at",
            "xxhash64(subscription_period_id) AS tiebreak",
            "true AS starts_paying",
        )
    )


def _with_conversion(assignments: DataFrame, cutoff: Cutoff) -> DataFrame:
    """Add the conversion outcome columns, based on ``registered_at`` and ``next_paid_at``."""
    return assignments.selectExpr(
        "*",
        "CASE primary_conversion_event WHEN 'registration' THEN registered_at "
        "WHEN 'first_paid_start' THEN next_paid_at END AS conversion_timestamp",
        f"coalesce(conversion_timestamp >= assigned_at AND conversion_timestamp < {_CONVERSION_WINDOW_END}, false) "
        "AS converted_within_30_days",
        f"{_CONVERSION_WINDOW_END} <= {cutoff.instant} AS is_conversion_outcome_mature",
    )


def conversions(
    linked_assignments: DataFrame, periods: DataFrame, cutoff: Cutoff
) -> DataFrame:
    """Return each assignment's conversion timestamp and whether it falls within the conversion window."""
    needs_paid_start = "primary_conversion_event <=> 'first_paid_start' AND customer_id IS NOT NULL AND assigned_at IS NOT NULL"
    assignment_events = linked_assignments.filter(needs_paid_start).selectExpr(
        "*", "assigned_at AS at", "xxhash64(assignment_id) AS tiebreak"
    )
    timeline = with_following(
        union_by_name([assignment_events, _get_paid_starts(periods)]),
        "customer_id",
        _TIMELINE_ORDER,
        next_paid_at=_NEXT_PAID_START,
    )
    assignments = union_by_name(
        [
            timeline.filter("assignment_id IS NOT NULL"),
            linked_assignments.filter(f"NOT ({needs_paid_start})"),
        ]
    )
    return _with_conversion(assignments, cutoff).selectExpr(
        *_ASSIGNMENT_COLUMNS,
        "was_exposed",
        "customer_id",
        "conversion_timestamp",
        "converted_within_30_days",
        "is_conversion_outcome_mature",
        "primary_conversion_event",
        "registered_at",
    )


def _build_financial_events(
    payments: DataFrame, periods: DataFrame, cutoff: Cutoff
) -> DataFrame:
    """Return payment events and monthly cost rate changes, with the changes signed for reverse chronological order."""
    # Unlike monthly revenue, a payment with neither amount nor type counts as a charge here.
    imputed_amount = "IF(payment_type = 'refund', -monthly_price, monthly_price)"
    revenue_events = filter_settled_payments(payments).selectExpr(
        "customer_id",
        "payment_timestamp AS at",
        "xxhash64(payment_id) AS tiebreak",
        f"{to_cents(f'coalesce(amount, {imputed_amount})')} AS cents",
        "CAST(amount IS NULL AS INT) AS imputed",
    )
    monthly_cost_cents = to_cents("monthly_cost")
    rate_changes = get_served_periods(periods, cutoff).selectExpr(
        "customer_id",
        "xxhash64(subscription_period_id) AS tiebreak",
        f"stack(2, served_until, {monthly_cost_cents}, started_at, -{monthly_cost_cents}) AS (at, rate_change)",
    )
    return union_by_name([revenue_events, rate_changes]).filter(
        "customer_id IS NOT NULL AND at IS NOT NULL"
    )


def compute_assignment_outcomes(
    linked_assignments: DataFrame,
    payments: DataFrame,
    periods: DataFrame,
    cutoff: Cutoff,
) -> DataFrame:
    """Return each assignment's conversion outcome and its revenue, cost and contribution over the next 90 days."""
    has_timeline = "customer_id IS NOT NULL AND assigned_at IS NOT NULL"
    is_mature = f"{_VALUE_WINDOW_END} <= {cutoff.instant}"
    # Only the window's start row carries the assignment details, and only a mature window needs an end row.
    detail_columns = [
        column
        for column in linked_assignments.columns
        if column not in ("assignment_id", "customer_id")
    ]
    window_boundaries = (
        linked_assignments.filter(has_timeline)
        .selectExpr(
            "*", f"stack(2, assigned_at, 1, {_VALUE_WINDOW_END}, -1) AS (at, sign)"
        )
        .filter(f"sign = 1 OR {is_mature}")
        .selectExpr(
            "assignment_id",
            "customer_id",
            "at",
            "sign",
            "xxhash64(assignment_id) AS tiebreak",
            *(f"IF(sign = 1, {column}, NULL) AS {column}" for column in detail_columns),
        )
    )
    timeline = with_following(
        union_by_name(
            [
                window_boundaries,
                _get_paid_starts(periods),
                _build_financial_events(payments, periods, cutoff),
            ]
        ),
        "customer_id",
        _TIMELINE_ORDER,
        next_paid_at=_NEXT_PAID_START,
        later_cents=running_sum("cents"),
        later_imputed=running_sum("imputed"),
        rate=running_sum("rate_change"),
        weighted_changes=running_sum(f"rate_change * {to_month_ticks('at')}"),
    )
    # The remaining cost is the sum of every later rate change multiplied by the months until that change.
    remaining_cost = f"weighted_changes - rate * {to_month_ticks('at')}"
    window_totals = (
        timeline.filter("assignment_id IS NOT NULL")
        .groupBy("tiebreak", "assignment_id", "customer_id")
        .agg(
            *aliased_columns(
                **{column: f"max({column})" for column in detail_columns},
                next_paid_at="min(next_paid_at)",
                cents="sum(sign * later_cents)",
                imputed="sum(sign * later_imputed)",
                cent_ticks=f"sum(sign * ({remaining_cost}))",
            )
        )
    )
    revenue_cents = "coalesce(cents, 0)"
    cost_cents = f"coalesce({divide_half_up('cent_ticks', str(TICKS_PER_MONTH))}, 0)"
    return _with_conversion(
        union_by_name(
            [window_totals, linked_assignments.filter(f"NOT ({has_timeline})")]
        ),
        cutoff,
    ).selectExpr(
        *_ASSIGNMENT_COLUMNS,
        *window_column_exprs(cutoff),
        "customer_id",
        "was_exposed",
        "conversion_timestamp",
        "converted_within_30_days",
        "is_conversion_outcome_mature",
        f"{is_mature} AS is_value_outcome_mature",
        f"IF({is_mature}, {from_cents(revenue_cents)}, NULL) AS effective_net_revenue_90d",
        f"IF({is_mature}, {from_cents(cost_cents)}, NULL) AS prorated_service_cost_90d",
        f"IF({is_mature}, {from_cents(f'{revenue_cents} - {cost_cents}')}, NULL) AS realized_contribution_90d",
        f"IF({is_mature}, coalesce(imputed, 0), NULL) AS imputed_amount_events_90d",
    )
