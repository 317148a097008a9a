"""Approximate distinct counts and quantiles from mergeable sketches, whose size doesn't grow with the group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cohortlake.functions.amounts import from_cents, to_cents, total
from cohortlake.functions.expressions import aliased_columns
from cohortlake.operators.levels import Grouping, aggregate, grouping_columns

# 2^14 HyperLogLog registers give a standard error of 0.8%, and nearly exact counts for small groups.
SKETCH_BITS = 14

# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 10_000

PERCENTILES = (10, 25, 50, 75, 90, 99)


def estimate_campaign_reach(assignments: DataFrame, grouping: Grouping) -> DataFrame:
    """Estimate the number of distinct people assigned and exposed.

    HyperLogLog sketches are built once at the finest grain, then merged for coarser aggregation levels.
    """
    grain_columns = [
        column for column in grouping_columns(grouping) if column != "level"
    ]
    sketches = assignments.groupBy(*grain_columns).agg(
        *aliased_columns(
            draws="count(*)",
            assigned=f"hll_sketch_agg(prospect_key, {SKETCH_BITS})",
            exposed=f"hll_sketch_agg(IF(first_exposed_at IS NULL, NULL, prospect_key), {SKETCH_BITS})",
        )
    )
    return aggregate(
        sketches,
        grouping,
        assignments=total("draws"),
        assigned_people="hll_sketch_estimate(hll_union_agg(assigned, true))",
        exposed_people="hll_sketch_estimate(hll_union_agg(exposed, true))",
    )


def estimate_value_quantiles(
    contribution: DataFrame,
    customers: DataFrame,
    cohort: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Estimate lifetime contribution percentiles by acquisition channel and whether the customer ever paid."""
    lifetime_values = (
        contribution.filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(*aliased_columns(cents=f"sum({to_cents('realized_contribution')})"))
        .join(customers, "customer_id", "left")
        .join(
            cohort.select("customer_id", "initial_paid_plan_id"), "customer_id", "left"
        )
    )
    probabilities = ", ".join(str(percentile / 100) for percentile in percentiles)
    group_columns = ("initial_acquisition_channel", "has_paid")
    return (
        lifetime_values.selectExpr("*", "initial_paid_plan_id IS NOT NULL AS has_paid")
        .groupBy(*group_columns)
        .agg(
            *aliased_columns(
                customers="count(*)",
                found=f"percentile_approx(cents, array({probabilities}), {QUANTILE_ACCURACY})",
            )
        )
        .selectExpr(
            "*",
            f"explode(map_from_arrays(array({', '.join(map(str, percentiles))}), found))",
        )
        .selectExpr(
            *group_columns,
            "key AS percentile",
            "customers",
            f"{from_cents('value')} AS lifetime_contribution",
        )
    )
