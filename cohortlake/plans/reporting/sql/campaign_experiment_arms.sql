WITH dated AS (
    SELECT
        *,
        (make_date(measurement_window_id[1:4]::INT, 1, 1) + to_quarters(measurement_window_id[7]::INT))::DATE
            AS closes_on,
        (SELECT data_through_date + 1 FROM reporting_cutoff) - closes_on AS days_since_close
    FROM campaign_assignment_outcomes
    WHERE campaign_id <> -1
)
SELECT
    campaign_id,
    campaign_name,
    measurement_window_id,
    assignment_arm,
    (closes_on - to_quarters(1))::DATE AS measurement_window_start,
    closes_on AS measurement_window_end_exclusive,
    days_since_close >= 30 AS is_measurement_window_final_30d,
    days_since_close >= 90 AS is_measurement_window_final_90d,
    count(*) AS assigned_eligible_people,
    count(*) FILTER (was_exposed) AS exposed_assignments,
    count(*) FILTER (is_conversion_outcome_mature) AS mature_conversion_assignments,
    count(*) FILTER (is_conversion_outcome_mature AND converted_within_30_days) AS conversions_30d,
    count(*) FILTER (is_value_outcome_mature) AS mature_value_assignments,
    sum(COLUMNS('(revenue|cost|contribution)_90d$'))::DECIMAL(20, 2),
    sum(imputed_amount_events_90d)::BIGINT AS imputed_amount_events_90d,
    avg(converted_within_30_days::INT) FILTER (is_conversion_outcome_mature) AS conversion_rate_30d,
    avg(dated.effective_net_revenue_90d) AS mean_effective_net_revenue_90d,
    avg(dated.realized_contribution_90d) AS mean_realized_contribution_90d
FROM dated
JOIN conform_campaigns USING (campaign_id)
GROUP BY ALL
