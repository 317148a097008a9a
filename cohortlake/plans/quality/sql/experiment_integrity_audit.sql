WITH drawn AS (
    SELECT
        *,
        count(*) OVER same_experiment AS draws,
        count(DISTINCT assignment_arm) OVER same_experiment AS arms,
        count(DISTINCT campaign_id) OVER (PARTITION BY objective, measurement_window_id, prospect_key) AS studies
    FROM conform_assignments
    JOIN conform_campaigns USING (campaign_id)
    WHERE campaign_id <> -1 AND measurement_window_id IS NOT NULL
    WINDOW same_experiment AS (PARTITION BY campaign_id, measurement_window_id, prospect_key)
)
SELECT
    campaign_id,
    measurement_window_id,
    count(*) AS assignments,
    count(*) - count(prospect_key) AS assignments_without_prospect,
    count(DISTINCT prospect_key) AS people,
    count(DISTINCT prospect_key) FILTER (draws > 1) AS repeated_people,
    count(DISTINCT prospect_key) FILTER (arms = 2) AS cross_arm_people,
    count(DISTINCT prospect_key) FILTER (objective = 'acquisition' AND studies > 1) AS people_in_other_acquisition,
    avg((assignment_arm = 'treatment')::INT) AS treatment_share,
    default_treatment_share AS planned_treatment_share
FROM drawn
GROUP BY ALL
