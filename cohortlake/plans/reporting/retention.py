"""Paid retention and customer lifetime value (CLV) over the first twelve monthly anniversaries."""

from pyspark.sql import DataFrame

from cohortlake.catalog import SEGMENTS
from cohortlake.functions.amounts import as_money, safe_divide, total
from cohortlake.functions.expressions import aliased_columns
from cohortlake.operators.joins import lookup_join
from cohortlake.operators.levels import aggregate
from cohortlake.plans.reporting.cutoff import Cutoff
from cohortlake.plans.reporting.periods import (
    PRECEDENCE,
    is_active_at,
    filter_paid_periods,
)

TENURE_MONTHS = 12
MINIMUM_SAMPLE = 30

_SEGMENT_LEVELS = {
    "plan_and_channel": ["initial_paid_plan_id", "initial_acquisition_channel"],
    "plan": ["initial_paid_plan_id"],
}
_MARGIN = "conditional_standard_contribution_margin"


def _anniversary_expr(months: int | str) -> str:
    """Return SQL for an anniversary, always offset from ``first_paid_at``: 31 Jan gives 29 Feb, then 31 Mar."""
    return f"timestampadd(MONTH, {months}, first_paid_at)"


def build_checkpoints(
    cohort: DataFrame, periods: DataFrame, cutoff: Cutoff
) -> DataFrame:
    """Build twelve rows per paying customer, with their segments and any active paid plan at each anniversary.

    The checkpoints are aggregated into an array and exploded afterwards, so only one row per customer is
    shuffled.
    """
    cohort_columns = (
        "customer_id",
        "first_paid_at",
        "paid_cohort_month",
        "initial_paid_plan_id",
        *SEGMENTS,
    )
    candidate = f"struct({PRECEDENCE}, plan_id, monthly_price - monthly_cost AS margin)"
    active_plan_exprs = ", ".join(
        f"min(IF({is_active_at(_anniversary_expr(month))}, {candidate}, NULL))"
        for month in range(1, TENURE_MONTHS + 1)
    )
    return (
        lookup_join(
            filter_paid_periods(periods), cohort.select(*cohort_columns), "customer_id"
        )
        .groupBy(*cohort_columns)
        .agg(*aliased_columns(answers=f"array({active_plan_exprs})"))
        .selectExpr(*cohort_columns, "posexplode(answers) AS (months_before, active)")
        .selectExpr(
            "customer_id",
            "months_before + 1 AS month_number",
            "paid_cohort_month",
            "initial_paid_plan_id",
            f"{_anniversary_expr('months_before + 1')} AS checkpoint_timestamp",
            f"checkpoint_timestamp <= {cutoff.instant} AS is_checkpoint_mature",
            "active.plan_id AS active_paid_plan_id",
            "active IS NOT NULL AS is_retained_paid",
            f"{as_money('active.margin')} AS {_MARGIN}",
            *SEGMENTS,
        )
    )


def compute_cohort_retention(checkpoints: DataFrame) -> DataFrame:
    """Compute retention at mature checkpoints by cohort, tenure month, first plan and segment."""
    return (
        checkpoints.filter("is_checkpoint_mature")
        .groupBy("paid_cohort_month", "month_number", "initial_paid_plan_id", *SEGMENTS)
        .agg(
            *aliased_columns(
                eligible_customers="count(*)",
                retained_customers="count_if(is_retained_paid)",
                paid_retention_rate=safe_divide(
                    "count_if(is_retained_paid)", "count(*)"
                ),
            )
        )
    )


def _aggregate_by_segment_and_month(checkpoints: DataFrame) -> DataFrame:
    """Aggregate additive measures by segment level and tenure month, including months with no mature checkpoints."""
    mature_margin = f"IF(is_checkpoint_mature, {_MARGIN}, NULL)"
    return aggregate(
        checkpoints,
        _SEGMENT_LEVELS,
        also_by=["month_number"],
        customers="count(month_number)",
        eligible_customers="count_if(is_checkpoint_mature)",
        retained_customers="count_if(is_checkpoint_mature AND is_retained_paid)",
        margins=f"count({mature_margin})",
        margin_sum=total(mature_margin),
    ).withColumnRenamed("level", "segment_level")


def compute_clv_components(checkpoints: DataFrame) -> DataFrame:
    """Compute survival, margin and expected contribution per tenure month, by first plan with and without channel."""
    return (
        _aggregate_by_segment_and_month(checkpoints)
        .filter("eligible_customers > 0")
        .selectExpr(
            "* EXCEPT (customers, margins, margin_sum)",
            f"{safe_divide('retained_customers', 'eligible_customers')} AS survival_probability",
            f"{safe_divide('margin_sum', 'margins')} AS {_MARGIN}",
            f"{safe_divide('margin_sum', 'eligible_customers')} AS expected_monthly_contribution",
        )
    )


def compute_expected_clv(checkpoints: DataFrame) -> DataFrame:
    """Compute a new paying customer's expected 12-month CLV per segment, or null if the sample is too small."""
    observed_months = "count_if(eligible_customers > 0)"
    min_eligible = "min(IF(eligible_customers > 0, eligible_customers, NULL))"
    is_sufficient = (
        f"{observed_months} = {TENURE_MONTHS} AND {min_eligible} >= {MINIMUM_SAMPLE}"
    )
    return (
        _aggregate_by_segment_and_month(checkpoints)
        .groupBy("segment_level", *_SEGMENT_LEVELS["plan_and_channel"])
        .agg(
            *aliased_columns(
                new_paid_weight="max(customers)",
                observed_tenure_months=observed_months,
                minimum_monthly_eligible_customers=min_eligible,
                expected_12m_paid_clv=f"IF({is_sufficient}, sum({safe_divide('margin_sum', 'eligible_customers')}), NULL)",
                is_sample_sufficient=is_sufficient,
            )
        )
        .filter("observed_tenure_months > 0")
    )
