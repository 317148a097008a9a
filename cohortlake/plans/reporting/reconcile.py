"""Reconciliation checks that detect dropped or duplicated rows in reports."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from cohortlake.catalog import (
    CAMPAIGN_DAILY,
    CUSTOMERS,
    QUALITY_ISSUES,
    PLANS,
    UNKNOWN_CAMPAIGN_ID,
    Tables,
)
from cohortlake.concurrency import map_concurrently
from cohortlake.functions.amounts import as_money, total, sum_money
from cohortlake.functions.expressions import aliased_columns
from cohortlake.plans.reporting.datasets import GRAINS, HELPER_GRAINS, Reporting
from cohortlake.sources.folder import create_local_df

_KNOWN_CAMPAIGN = f"campaign_id != {UNKNOWN_CAMPAIGN_ID}"

# Maps each report to its detail dataset and the row-level expression summed for each additive column.
_ADDITIVE_COLUMNS = {
    "monthly_paid_movement": (
        "customer_monthly_state",
        {
            "opening_paid_customers": "int(is_opening_paid_customer)",
            "churned_paid_customers": "int(churned_opening_customer)",
            "reactivation_events": "reactivation_events",
        },
    ),
    "paid_cohort_retention": (
        "customer_clv_checkpoints",
        {
            "eligible_customers": "int(is_checkpoint_mature)",
            "retained_customers": "int(is_checkpoint_mature AND is_retained_paid)",
        },
    ),
    "payment_recovery_report": (
        "payment_recovery_episodes",
        {
            "failed_billing_episodes": "1",
            "recovered_episodes": "int(recovered_within_7_days)",
        },
    ),
    "customer_value_report": (
        "customer_monthly_contribution",
        {
            "effective_net_revenue": "effective_net_revenue",
            "realized_contribution": "realized_contribution",
        },
    ),
    "campaign_daily_performance": ("campaign_days", {"spend": "spend"}),
    "campaign_experiment_arms": (
        "campaign_assignment_outcomes",
        {
            "assigned_eligible_people": f"int({_KNOWN_CAMPAIGN})",
            "conversions_30d": f"int({_KNOWN_CAMPAIGN} AND is_conversion_outcome_mature AND converted_within_30_days)",
            "realized_contribution_90d": f"IF({_KNOWN_CAMPAIGN}, realized_contribution_90d, NULL)",
        },
    ),
}
DETAIL_DATASETS = tuple(detail for detail, _ in _ADDITIVE_COLUMNS.values())

# Control totals computed from each report before publishing.
_CONTROL_TOTALS = {
    "new_paid_customers_monthly": {"new_paid_customers": "sum(new_paid_customers)"},
    "monthly_paid_movement": {
        "movement_opening_paid": "sum(opening_paid_customers)",
        "movement_churned_paid": "sum(churned_paid_customers)",
    },
    "paid_cohort_retention": {
        "retention_eligible": "sum(eligible_customers)",
        "retention_retained": "sum(retained_customers)",
    },
    "payment_recovery_report": {
        "failed_billing_episodes": "sum(failed_billing_episodes)",
        "recovered_episodes": "sum(recovered_episodes)",
    },
    "campaign_daily_performance": {"campaign_daily_rows": "count(*)"},
    "campaign_incremental_performance": {
        "incremental_windows": "count(*)",
        "final_90d_windows": "count_if(is_measurement_window_final_90d)",
    },
    "data_quality_report": {"quality_issues": "sum(issue_records)"},
    "expected_12m_paid_clv": {
        "sufficient_plan_clv_rows": "count_if(segment_level = 'plan' AND expected_12m_paid_clv > 0)"
    },
}

# (value, upper bound) pairs. Each name refers to a control total or a model table's row count.
_UPPER_BOUNDS = (
    ("movement_churned_paid", "movement_opening_paid"),
    ("retention_retained", "retention_eligible"),
    ("recovered_episodes", "failed_billing_episodes"),
    ("final_90d_windows", "incremental_windows"),
    ("new_paid_customers", CUSTOMERS.name),
    ("campaign_daily_rows", CAMPAIGN_DAILY.name),
    ("sufficient_plan_clv_rows", PLANS.name),
    ("quality_issues", QUALITY_ISSUES),
    (QUALITY_ISSUES, "quality_issues"),
)


def count_grains(df: DataFrame, grain: tuple[str, ...]) -> DataFrame:
    """Return one row with ``row_count``, ``distinct_grains`` and ``repeated_grains`` (expected to be 0)."""
    return (
        df.groupBy(*grain)
        .count()
        .agg(
            *aliased_columns(
                row_count=total("count"),
                distinct_grains="count_if(count > 0)",
                repeated_grains="count_if(count > 1)",
            )
        )
    )


def audit_grains(reporting: Reporting) -> DataFrame:
    """Run ``count_grains`` on every helper dataset and report."""

    def audit_dataset(name: str) -> tuple:
        (counts,) = count_grains(reporting[name], GRAINS[name]).collect()
        return name, "helper" if name in HELPER_GRAINS else "report", *counts

    return create_local_df(
        reporting.spark,
        map_concurrently(reporting.spark, GRAINS, audit_dataset).values(),
        "dataset STRING, layer STRING, row_count BIGINT, distinct_grains BIGINT, repeated_grains BIGINT",
    )


def _compute_totals(
    spark: SparkSession, datasets: Tables, aggregates: Mapping[str, Mapping[str, str]]
) -> dict[str, dict]:
    """Compute and collect the named global aggregates for each dataset."""

    def aggregate_dataset(name: str) -> dict:
        (row,) = datasets[name].agg(*aliased_columns(**aggregates[name])).collect()
        return row.asDict()

    return map_concurrently(spark, aggregates, aggregate_dataset)


def reconcile_details(reporting: Reporting) -> DataFrame:
    """Compare report totals with detail dataset totals, returning one row per report and additive column."""
    sum_exprs = {}
    for report, (detail, detail_exprs) in _ADDITIVE_COLUMNS.items():
        sum_exprs[report] = {column: sum_money(column) for column in detail_exprs}
        sum_exprs[detail] = {
            column: sum_money(expr) for column, expr in detail_exprs.items()
        }
    totals = _compute_totals(
        reporting.spark, dict(zip(sum_exprs, reporting.several(*sum_exprs))), sum_exprs
    )
    rows = [
        (report, column, totals[report][column], totals[detail][column])
        for report, (detail, columns) in _ADDITIVE_COLUMNS.items()
        for column in columns
    ]
    schema = "report STRING, measure STRING, report_total DECIMAL(20, 2), detail_total DECIMAL(20, 2)"
    return create_local_df(reporting.spark, rows, schema).selectExpr(
        "*",
        f"{as_money('detail_total - report_total')} AS difference",
        "detail_total = report_total AS is_reconciled",
    )


def compute_control_totals(
    spark: SparkSession, reports: Tables
) -> dict[str, int | None]:
    """Compute the twelve control totals from the reports."""
    totals_by_report = _compute_totals(spark, reports, _CONTROL_TOTALS)
    return {
        name: value
        for totals in totals_by_report.values()
        for name, value in totals.items()
    }


def validate_control_totals(
    totals: Mapping[str, int | None], model_row_counts: Mapping[str, int]
) -> list[str]:
    """Return validation errors for the control totals, given the row counts of the eight model tables."""
    non_null_totals = {
        name: value
        for name, value in {**totals, **model_row_counts}.items()
        if value is not None
    }
    return [
        *(f"{name} is missing" for name in totals if name not in non_null_totals),
        *(
            f"{name} is negative"
            for name, value in non_null_totals.items()
            if value < 0
        ),
        *(
            f"{name} exceeds {bound}"
            for name, bound in _UPPER_BOUNDS
            if name in non_null_totals
            and bound in non_null_totals
            and non_null_totals[name] > non_null_totals[bound]
        ),
    ]
