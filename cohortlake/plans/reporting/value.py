"""Monthly revenue, service cost and contribution per customer."""

from pyspark.sql import DataFrame

from cohortlake.catalog import SEGMENTS
from cohortlake.functions.amounts import from_cents, to_cents, divide_half_up, total
from cohortlake.functions.calendar import (
    MICROS_PER_DAY,
    micros_between,
    truncate_to_month,
    month_sequence,
)
from cohortlake.functions.expressions import aliased_columns
from cohortlake.operators.joins import union_by_name
from cohortlake.plans.reporting.cutoff import Cutoff

IS_CHARGE = "payment_type IN ('initial', 'renewal', 'retry')"

# Signed payment amount at the plan's list price, used to impute missing amounts.
LIST_AMOUNT = f"CASE WHEN {IS_CHARGE} THEN monthly_price WHEN payment_type = 'refund' THEN -monthly_price END"

_COST_IN_CENTS = divide_half_up(
    "sum(cent_micros)", f"(day(last_day(month_start)) * {MICROS_PER_DAY})"
)


def filter_settled_payments(payments: DataFrame) -> DataFrame:
    """Return the payments that count as revenue: successful payments in a period with a plan."""
    return payments.filter("payment_status = 'succeeded' AND plan_id IS NOT NULL")


def get_served_periods(periods: DataFrame, cutoff: Cutoff) -> DataFrame:
    """Return periods with a plan and service time before the cutoff, adding the capped end as ``served_until``."""
    return (
        periods.filter(f"plan_id IS NOT NULL AND started_at < {cutoff.instant}")
        .selectExpr("*", f"least(ended_at, {cutoff.instant}) AS served_until")
        .filter("started_at < served_until")
    )


def _explode_service_months(periods: DataFrame, cutoff: Cutoff) -> DataFrame:
    """Explode periods into months, with cost as an integer (cents times microseconds) so that sums are exact."""
    months = month_sequence(
        truncate_to_month("started_at"),
        truncate_to_month("served_until - INTERVAL 1 MICROSECOND"),
    )
    served_micros = micros_between(
        "greatest(started_at, CAST(month_start AS TIMESTAMP))",
        "least(served_until, CAST(add_months(month_start, 1) AS TIMESTAMP))",
    )
    monthly_cost_cents = f"CAST({to_cents('monthly_cost')} AS DECIMAL(10, 0))"
    return (
        get_served_periods(periods, cutoff)
        .selectExpr("*", f"explode({months}) AS month_start")
        .selectExpr(
            "customer_id",
            "month_start",
            f"{monthly_cost_cents} * {served_micros} AS cent_micros",
        )
    )


def compute_service_cost(periods: DataFrame, cutoff: Cutoff) -> DataFrame:
    """Compute service cost per customer and month, prorated by service time and rounded once after summing."""
    return (
        _explode_service_months(periods, cutoff)
        .groupBy("customer_id", "month_start")
        .agg(
            *aliased_columns(
                prorated_service_cost=from_cents(_COST_IN_CENTS),
                service_periods="count(*)",
            )
        )
    )


def compute_monthly_contribution(
    payments: DataFrame, periods: DataFrame, cutoff: Cutoff
) -> DataFrame:
    """Compute revenue, refunds, service cost and contribution per customer and month.

    Payments and service months are unioned and aggregated once, which avoids two separate
    aggregations and a full outer join.
    """
    revenue = filter_settled_payments(payments).selectExpr(
        "customer_id",
        f"{truncate_to_month('payment_timestamp')} AS month_start",
        f"{IS_CHARGE} AS is_charge",
        f"{to_cents('amount')} AS reported",
        f"{to_cents(f'coalesce(amount, {LIST_AMOUNT})')} AS effective",
        "amount IS NULL AS is_imputed",
    )
    return (
        union_by_name([revenue, _explode_service_months(periods, cutoff)])
        .groupBy("customer_id", "month_start")
        .agg(
            *aliased_columns(
                reported_net_revenue=from_cents(total("reported")),
                effective_charge_revenue=from_cents(
                    total("IF(is_charge, effective, 0)")
                ),
                effective_refund_amount=from_cents(
                    total("IF(NOT is_charge, effective, 0)")
                ),
                effective_net_revenue=from_cents(total("effective")),
                prorated_service_cost=from_cents(f"coalesce({_COST_IN_CENTS}, 0)"),
                realized_contribution=from_cents(
                    f"{total('effective')} - coalesce({_COST_IN_CENTS}, 0)"
                ),
                imputed_amount_events="count_if(is_imputed)",
                succeeded_payment_events="count(is_imputed)",
            )
        )
    )


def build_customer_value(contribution: DataFrame, customers: DataFrame) -> DataFrame:
    """Enrich the monthly contribution of known customers with dimension columns for dashboards."""
    grain = ("customer_id", "month_start")
    metric_columns = [column for column in contribution.columns if column not in grain]
    return (
        contribution.filter("customer_id IS NOT NULL")
        .join(customers, "customer_id", "left")
        .selectExpr(*grain, "signup_timestamp", *SEGMENTS, *metric_columns)
    )
