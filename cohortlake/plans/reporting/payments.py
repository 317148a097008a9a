"""Reconciliation of staged payments and audit of monthly billing cycles."""

from pyspark.sql import DataFrame

from cohortlake.catalog import PAYMENTS
from cohortlake.functions.amounts import as_money, sum_money
from cohortlake.functions.calendar import truncate_to_month, whole_months_between
from cohortlake.functions.expressions import first_matching_name, aliased_columns
from cohortlake.operators.joins import lookup_join, union_by_name
from cohortlake.plans.model.conform import cast_deliveries
from cohortlake.plans.reporting.billing import number_attempts
from cohortlake.plans.reporting.cutoff import Cutoff
from cohortlake.plans.reporting.value import IS_CHARGE

_PATHS = ("revenue", "recovery")
_AGGREGATES = {
    "deliveries": "count(*)",
    "missing_amounts": "count_if(amount IS NULL)",
    "amount": sum_money("amount"),
}

# Disposition rules for current payments; the first match wins. Payments in a billing episode use the episode rules.
_REVENUE_DISPOSITIONS = {
    "not_succeeded": "NOT payment_status <=> 'succeeded'",
    "no_period": "subscription_period_id IS NULL",
    "no_plan": "plan_id IS NULL",
    "no_customer": "customer_id IS NULL",
    "reported": "true",
}
_NON_EPISODE_DISPOSITIONS = {
    "not_a_charge": f"NOT coalesce({IS_CHARGE}, false)",
    "no_period": "subscription_period_id IS NULL",
}
_EPISODE_DISPOSITIONS = {
    "orphan_retry": "billing_episode_number = 0",
    "failed_episode": "is_failed",
    "other_episode": "true",
}


def _aggregate_payments(payments: DataFrame, **group_exprs: str) -> DataFrame:
    return payments.groupBy(
        *aliased_columns(
            month_start=truncate_to_month("payment_timestamp"), **group_exprs
        )
    ).agg(*aliased_columns(**_AGGREGATES))


def _explode_entries(totals: DataFrame, *entries: tuple[str, str, int]) -> DataFrame:
    """Explode each row of ``totals`` into one row per ``(path, disposition, sign)`` entry."""
    stack_args = ", ".join(
        f"'{path}', {disposition}, {sign}" for path, disposition, sign in entries
    )
    return totals.selectExpr(
        "month_start",
        *_AGGREGATES,
        f"stack({len(entries)}, {stack_args}) AS (path, disposition, sign)",
    )


def _aggregate_episode_payments(payments: DataFrame) -> DataFrame:
    episode_key = ("subscription_period_id", "billing_episode_number")
    episode_months = (
        number_attempts(payments, "amount")
        .groupBy(
            *episode_key,
            *aliased_columns(month_start=truncate_to_month("attempted_at")),
        )
        .agg(
            *aliased_columns(
                **_AGGREGATES, fails="bool_or(failed AND attempted_at IS NOT NULL)"
            )
        )
    )
    # Window partitions stay small: each episode now has one row per month, regardless of its attempt count.
    return episode_months.selectExpr(
        "*", f"bool_or(fails) OVER (PARTITION BY {', '.join(episode_key)}) AS is_failed"
    )


def reconcile_payments(staged_payments: DataFrame, payments: DataFrame) -> DataFrame:
    """Return the delivery count, missing amount count and total amount by path, disposition and month.

    Every delivery is counted once on the revenue path and once on the recovery (billing episode) path.
    ``payments`` holds the current records and is scanned twice. Superseded totals are derived by subtracting
    the current records from all deliveries with a non-null key.
    """
    staged_totals = _aggregate_payments(
        cast_deliveries(staged_payments, PAYMENTS),
        stale="IF(payment_id IS NULL, 'keyless', 'superseded')",
    )
    current_totals = _aggregate_payments(
        payments,
        revenue=first_matching_name(_REVENUE_DISPOSITIONS),
        recovery=first_matching_name(_NON_EPISODE_DISPOSITIONS),
    )
    entries = [
        _explode_entries(staged_totals, *((path, "stale", 1) for path in _PATHS)),
        _explode_entries(
            current_totals,
            *((path, "'superseded'", -1) for path in _PATHS),
            *((path, path, 1) for path in _PATHS),
        ),
        _explode_entries(
            _aggregate_episode_payments(payments),
            ("recovery", first_matching_name(_EPISODE_DISPOSITIONS), 1),
        ),
    ]
    signed_sums = {name: f"sum(sign * {name})" for name in _AGGREGATES} | {
        "amount": sum_money("sign * amount")
    }
    classified_entries = union_by_name(entries).filter("disposition IS NOT NULL")
    return (
        classified_entries.groupBy("path", "disposition", "month_start")
        .agg(*aliased_columns(**signed_sums))
        .filter("deliveries > 0")
    )


def audit_billing_cycles(
    periods: DataFrame, payments: DataFrame, cutoff: Cutoff
) -> DataFrame:
    """Aggregate paid periods' completed billing cycles, list amount and collected amount by month, plan and status.

    A cycle is unbilled, unpaid, paid or charged repeatedly. Each attempt's cycle number is derived from its
    timestamp, which avoids joining attempts to every cycle of their period.
    """
    last_completed_cycle = f"{whole_months_between('started_at', cutoff.instant)} - 1"
    last_started_cycle = whole_months_between(
        "started_at", "(ended_at - INTERVAL 1 MICROSECOND)"
    )
    period_columns = (
        "subscription_period_id",
        "plan_id",
        "monthly_price",
        "started_at",
    )
    billable_periods = (
        periods.filter(f"is_paid_plan AND started_at < {cutoff.instant}")
        .selectExpr(
            *period_columns,
            f"least({last_completed_cycle}, {last_started_cycle}) AS last_cycle",
        )
        .filter("last_cycle >= 0")
    )
    charges = payments.filter(
        f"{IS_CHARGE} AND subscription_period_id IS NOT NULL"
    ).selectExpr(
        "subscription_period_id",
        "payment_timestamp",
        "amount",
        "payment_status <=> 'succeeded' AS succeeded",
    )
    attempts = (
        lookup_join(charges, billable_periods, "subscription_period_id")
        .selectExpr(
            "*", f"{whole_months_between('started_at', 'payment_timestamp')} AS cycle"
        )
        .filter("cycle BETWEEN 0 AND last_cycle")
    )
    status = first_matching_name(
        {
            "unbilled": "count(succeeded) = 0",
            "unpaid": "count_if(succeeded) = 0",
            "paid": "count_if(succeeded) = 1",
            "charged_repeatedly": "true",
        }
    )
    return (
        union_by_name(
            [
                billable_periods.selectExpr(
                    "*", "explode(sequence(0, last_cycle)) AS cycle"
                ),
                attempts,
            ]
        )
        .groupBy(*period_columns, "cycle")
        .agg(
            *aliased_columns(
                billing_status=status, collected="sum(IF(succeeded, amount, NULL))"
            )
        )
        .groupBy(
            *aliased_columns(
                month_start=f"add_months({truncate_to_month('started_at')}, cycle)"
            ),
            "plan_id",
            "billing_status",
        )
        .agg(
            *aliased_columns(
                cycles="count(*)",
                list_amount=as_money("sum(monthly_price)"),
                collected_amount=sum_money("collected"),
            )
        )
    )
