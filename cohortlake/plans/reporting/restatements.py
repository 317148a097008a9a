"""Restatements of previously complete months caused by late-arriving and corrected records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cohortlake.catalog import Tables
from cohortlake.concurrency import map_concurrently
from cohortlake.functions.amounts import sum_money
from cohortlake.functions.calendar import truncate_to_month
from cohortlake.functions.expressions import aliased_columns
from cohortlake.operators.joins import union_by_name
from cohortlake.operators.sizing import repartition_by_input_size
from cohortlake.plans.reporting.cutoff import Cutoff
from cohortlake.plans.reporting.datasets import REPORT_GRAINS
from cohortlake.sources.scratch import materialize

# Target input size per task when pairing the materialized metrics.
TASK_BYTES = 2**20

# Maps each compared report to its date column and metric columns.
RESTATEMENT_METRICS = {
    "new_paid_customers_monthly": ("month_start", ["new_paid_customers"]),
    "monthly_paid_movement": (
        "month_start",
        ["opening_paid_customers", "churned_paid_customers"],
    ),
    "payment_recovery_report": (
        "failure_month",
        ["failed_billing_episodes", "recovered_episodes"],
    ),
    "customer_value_report": (
        "month_start",
        ["effective_net_revenue", "realized_contribution"],
    ),
    "campaign_daily_performance": ("metric_date", ["spend"]),
}


def _pair_metrics(
    before: DataFrame, after: DataFrame, grain: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Return the before and after values of each metric at the given grain.

    A union and aggregation matches null keys and avoids a full outer join. Each side is materialized first;
    otherwise one task would hold the sort buffers and hash tables for both inputs as well as for pairing them.
    """
    sides = {"before": before, "after": after}

    def materialize_side(side: str) -> DataFrame:
        return materialize(
            sides[side].selectExpr(
                *grain, *(f"{name} AS {name}_{side}" for name in metrics)
            ),
            side,
        )

    combined = union_by_name(
        map_concurrently(before.sparkSession, sides, materialize_side).values()
    )
    combined = repartition_by_input_size(combined, *grain, task_bytes=TASK_BYTES)

    def build_pair_expr(name: str) -> str:
        fields = ", ".join(f"{sum_money(f'{name}_{side}')} AS {side}" for side in sides)
        return f"struct('{name}' AS metric, {fields})"

    pairs_expr = f"array({', '.join(map(build_pair_expr, metrics))})"
    return (
        combined.groupBy(*grain)
        .agg(*aliased_columns(pairs=pairs_expr))
        .selectExpr(*grain, "inline(pairs)")
    )


def find_restatements(before: Tables, after: Tables) -> DataFrame:
    """Return before and after totals and the number of restated report rows per metric and month.

    Only months that were complete in ``before`` are compared. The inputs may be two versions of a reporting store.
    """
    cutoff = Cutoff(before["reporting_cutoff"].first().data_through_date)

    def compare_report(report: str) -> DataFrame:
        date_column, metrics = RESTATEMENT_METRICS[report]
        complete_month_dfs = (
            snapshot[report].filter(cutoff.completes(date_column))
            for snapshot in (before, after)
        )
        paired = _pair_metrics(*complete_month_dfs, REPORT_GRAINS[report], metrics)
        return paired.selectExpr(
            "metric",
            f"{truncate_to_month(date_column)} AS month_start",
            "before",
            "after",
        )

    compared = union_by_name(
        map_concurrently(
            before["reporting_cutoff"].sparkSession, RESTATEMENT_METRICS, compare_report
        ).values()
    )
    return compared.groupBy("metric", "month_start").agg(
        *aliased_columns(
            value_before=sum_money("before"),
            value_after=sum_money("after"),
            difference=sum_money("after - before"),
            restated_rows="count_if(before != after)",
        )
    )
