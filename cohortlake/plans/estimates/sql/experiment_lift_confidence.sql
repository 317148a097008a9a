WITH tested AS (
    SELECT
        *,
        (treatment_conversions_30d + 1) / (treatment_eligible_30d + 2) AS p,
        (holdout_conversions_30d + 1) / (holdout_eligible_30d + 2) AS q,
        1.96 * sqrt(p * (1 - p) / (treatment_eligible_30d + 2) + q * (1 - q) / (holdout_eligible_30d + 2)) AS reach,
        treatment_eligible_30d + holdout_eligible_30d AS n,
        (treatment_eligible_30d - n * default_treatment_share)::DOUBLE AS surplus,
        sqrt(n * default_treatment_share * (1 - default_treatment_share)) AS deviation
    FROM campaign_incremental_performance
    JOIN conform_campaigns USING (campaign_id)
    WHERE incremental_conversion_lift IS NOT NULL
)
SELECT
    campaign_id,
    measurement_window_id,
    treatment_eligible_30d AS treatment_assignments,
    holdout_eligible_30d AS holdout_assignments,
    incremental_conversion_lift AS conversion_lift,
    greatest(p - q - reach, -1) AS lower_bound,
    least(p - q + reach, 1) AS upper_bound,
    0 NOT BETWEEN lower_bound AND upper_bound AS is_significant,
    surplus / nullif(deviation, 0) AS split_z_score,
    abs(surplus) > 3.29 * deviation AS is_split_off
FROM tested
