-- Each campaign's windows with their spend, and each arm's whole row as a struct.
SELECT windows.*, sum(spend)::DECIMAL(20, 2) AS spend, count(metric_date) - count(spend) AS missing_spend_days
FROM (
    SELECT
        campaign_id,
        COLUMNS('measurement_window'),
        any_value(arm) FILTER (assignment_arm = 'treatment') AS treated,
        any_value(arm) FILTER (assignment_arm = 'holdout') AS held_out
    FROM campaign_experiment_arms AS arm
    WHERE measurement_window_id IS NOT NULL
    GROUP BY ALL
) AS windows
LEFT JOIN conform_campaign_daily AS reported
    ON reported.campaign_id = windows.campaign_id AND date_trunc('quarter', metric_date) = measurement_window_start
GROUP BY ALL
