"""Bootstrap confidence intervals for each campaign's lift in contribution per assigned person.

Contributions are mostly zero and heavily skewed, so a normal approximation would be misleading. Resampling
uses Poisson weights, which need no coordination between tasks. Equal values are pre-aggregated: a value that
occurs k times gets one Poisson(k) weight, so the cost scales with distinct values rather than assignments.

Each value's weights are randomly permuted, evenly spaced Poisson quantiles rather than independent draws.
This stratified sampling stabilizes the bounds when one large account dominates them.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortlake.catalog import UNKNOWN_CAMPAIGN_ID
from cohortlake.functions.amounts import to_cents, safe_divide
from cohortlake.functions.expressions import aliased_columns
from cohortlake.operators.joins import lookup_join
from cohortlake.operators.sizing import spread
from cohortlake.plans.reporting.campaigns import ARMS, lift_expr
from cohortlake.plans.reporting.cutoff import Cutoff
from cohortlake.plans.reporting.outcomes import VALUE_DAYS, window_is_final
from cohortlake.sources.scratch import materialize

RESAMPLES = 4000
MINIMUM_NON_ZERO = 30
VALUES_PER_SHARD = 1000


def bootstrap_contribution_intervals(
    outcomes: DataFrame, cutoff: Cutoff, num_resamples: int = RESAMPLES
) -> DataFrame:
    """Compute each campaign's lift, standard error and 95% confidence interval over its finalized windows."""
    value_counts = materialize(
        outcomes.filter(
            f"campaign_id != {UNKNOWN_CAMPAIGN_ID} AND assignment_arm IS NOT NULL AND is_value_outcome_mature "
            f"AND {window_is_final(VALUE_DAYS, cutoff)}"
        )
        .groupBy("campaign_id", *aliased_columns(value="realized_contribution_90d"))
        .agg(
            *aliased_columns(
                **{arm: f"count_if(assignment_arm = '{arm}')" for arm in ARMS}
            )
        ),
        "values",
    )
    moments = {}
    for arm in ARMS:
        moments[f"{arm}_assignments"] = f"sum({arm})"
        moments[f"{arm}_non_zero"] = f"sum(IF(value = 0, 0, {arm}))"
        moments[f"{arm}_sum"] = f"sum(value * {arm})"
        moments[f"{arm}_squares"] = f"sum(value * value * {arm})"
    campaign_stats = value_counts.groupBy("campaign_id").agg(
        *aliased_columns(**moments, shards=f"ceil(count(*) / {VALUES_PER_SHARD})")
    )

    def variance_of_mean(arm: str) -> str:
        numerator = f"{arm}_squares * {arm}_assignments - {arm}_sum * {arm}_sum"
        return safe_divide(numerator, f"pow({arm}_assignments, 3)")

    eligible_campaigns = campaign_stats.filter(
        " AND ".join(f"{arm}_non_zero >= {MINIMUM_NON_ZERO}" for arm in ARMS)
    )
    sharded = lookup_join(
        value_counts, eligible_campaigns.select("campaign_id", "shards"), "campaign_id"
    ).filter("shards IS NOT NULL")
    return campaign_stats.join(
        _compute_percentile_bounds(sharded, num_resamples), "campaign_id", "left"
    ).selectExpr(
        "campaign_id",
        "treatment_assignments",
        "holdout_assignments",
        f"{lift_expr('sum', 'assignments')} AS contribution_lift",
        f"sqrt({' + '.join(map(variance_of_mean, ARMS))}) AS standard_error",
        "bounds[0] AS lower_bound",
        "bounds[1] AS upper_bound",
    )


def _compute_percentile_bounds(
    value_counts: DataFrame, num_resamples: int
) -> DataFrame:
    """Compute the 2.5th and 97.5th percentiles of each campaign's resampled lift."""

    # Both functions are nested so they are serialized with the task and executors don't need this package.
    def poisson_quantiles(mean: int) -> np.ndarray:
        half_width = int(6 * mean**0.5) + 6
        support = np.arange(max(mean - half_width, 0), mean + half_width)
        log_mass = np.cumsum(np.log(mean / np.maximum(support, 1)))
        cumulative = np.cumsum(np.exp(log_mass - log_mass.max()))
        return support[
            np.searchsorted(
                cumulative / cumulative[-1],
                (np.arange(num_resamples) + 0.5) / num_resamples,
            )
        ]

    def resample(key: tuple, shard: pa.Table) -> pa.Table:
        """Return each arm's size and sum per resample. Seeding by key and sorting make the draws deterministic."""
        campaign_id, shard_number = (part.as_py() for part in key)
        rng = np.random.default_rng([campaign_id, shard_number])
        shard = shard.sort_by("cents")
        sums = {
            "campaign_id": np.full(num_resamples, campaign_id, np.int32),
            "resample": np.arange(num_resamples),
        }
        for arm in ARMS:
            size, cents = np.zeros((2, num_resamples), np.int64)
            counts = shard[arm].to_numpy()
            for count in np.unique(counts[counts > 0]):
                amounts = shard["cents"].to_numpy()[counts == count]
                weights = rng.permuted(
                    np.tile(poisson_quantiles(count), (len(amounts), 1)), axis=1
                )
                size += weights.sum(axis=0)
                cents += amounts @ weights
            sums |= {f"{arm}_size": size, f"{arm}_cents": cents}
        return pa.table(sums)

    arm_schema = ", ".join(f"{arm}_size BIGINT, {arm}_cents BIGINT" for arm in ARMS)
    means = (f"try_divide(sum({arm}_cents), sum({arm}_size) * 100)" for arm in ARMS)
    shards = value_counts.selectExpr(
        "*", f"{to_cents('value')} AS cents", "pmod(xxhash64(value), shards) AS shard"
    )
    return (
        spread(shards, "campaign_id", "shard")
        .groupBy("campaign_id", "shard")
        .applyInArrow(resample, f"campaign_id INT, resample BIGINT, {arm_schema}")
        .groupBy("campaign_id", "resample")
        .agg(*aliased_columns(lift=" - ".join(means)))
        .groupBy("campaign_id")
        .agg(*aliased_columns(bounds="percentile(lift, array(0.025, 0.975))"))
    )
