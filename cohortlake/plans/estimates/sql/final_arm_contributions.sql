-- The values that bootstrap_incremental_value resamples.
SELECT
    campaign_id,
    list(outcome.realized_contribution_90d::DOUBLE) FILTER (assignment_arm = 'treatment') AS treatment,
    list(outcome.realized_contribution_90d::DOUBLE) FILTER (assignment_arm = 'holdout') AS holdout
FROM campaign_assignment_outcomes AS outcome
JOIN campaign_experiment_arms USING (campaign_id, measurement_window_id, assignment_arm)
WHERE is_value_outcome_mature AND is_measurement_window_final_90d
GROUP BY ALL
