"""Statistical significance of experiment lift, and sample ratio mismatch (SRM) checks."""

from pyspark.sql import DataFrame

from cohortlake.catalog import UNKNOWN_CAMPAIGN_ID
from cohortlake.functions.amounts import safe_divide
from cohortlake.functions.expressions import aliased_columns
from cohortlake.plans.reporting.campaigns import ARMS, lift_expr
from cohortlake.plans.reporting.cutoff import Cutoff
from cohortlake.plans.reporting.outcomes import CONVERSION_DAYS, window_is_final

# Two-sided critical z-values: 95% for the confidence interval, 99.9% for the SRM check.
INTERVAL_Z = 1.96
MISMATCH_Z = 3.29


def compute_lift_confidence(
    conversions: DataFrame, campaigns: DataFrame, cutoff: Cutoff
) -> DataFrame:
    """Compute conversion lift, a 95% confidence interval and an SRM check per finalized window with both arms.

    Uses the Agresti-Caffo interval, which adds one success and one failure to each arm and so remains
    reliable for small holdouts with no conversions.
    """
    counts = {
        f"{arm}_assignments": f"count_if(assignment_arm = '{arm}')" for arm in ARMS
    }
    successes = {
        f"{arm}_converted": f"count_if(assignment_arm = '{arm}' AND converted_within_30_days)"
        for arm in ARMS
    }
    rates = {arm: f"(({arm}_converted + 1) / ({arm}_assignments + 2))" for arm in ARMS}
    variance = " + ".join(
        f"{rate} * (1 - {rate}) / ({arm}_assignments + 2)"
        for arm, rate in rates.items()
    )
    adjusted_lift = " - ".join(rates.values())
    margin_of_error = f"{INTERVAL_Z} * sqrt({variance})"

    share = "double(default_treatment_share)"
    expected = f"(treatment_assignments + holdout_assignments) * {share}"
    return (
        conversions.filter(
            f"campaign_id != {UNKNOWN_CAMPAIGN_ID} AND is_conversion_outcome_mature "
            f"AND {window_is_final(CONVERSION_DAYS, cutoff)}"
        )
        .groupBy("campaign_id", "measurement_window_id")
        .agg(*aliased_columns(**counts, **successes))
        .filter("treatment_assignments > 0 AND holdout_assignments > 0")
        .join(
            campaigns.select("campaign_id", "default_treatment_share"),
            "campaign_id",
            "left",
        )
        .selectExpr(
            "campaign_id",
            "measurement_window_id",
            *counts,
            f"{lift_expr('converted', 'assignments')} AS conversion_lift",
            f"greatest({adjusted_lift} - {margin_of_error}, -1) AS lower_bound",
            f"least({adjusted_lift} + {margin_of_error}, 1) AS upper_bound",
            f"abs({adjusted_lift}) > {margin_of_error} AS is_significant",
            f"{safe_divide(f'treatment_assignments - {expected}', f'sqrt({expected} * (1 - {share}))')} AS split_z_score",
            f"abs(treatment_assignments - {expected}) > {MISMATCH_Z} * sqrt({expected} * (1 - {share})) AS is_split_off",
        )
    )
