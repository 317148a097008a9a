WITH lags AS (
    SELECT
        *,
        assigned_at + INTERVAL 90 DAY <= data_through_exclusive AS is_mature,
        floor((epoch_us(conversion_timestamp) - epoch_us(assigned_at)) / (30 * 86400e6)) AS band
    FROM assignment_conversions
    CROSS JOIN reporting_cutoff
    WHERE assigned_at IS NOT NULL
), final_windows AS (
    SELECT DISTINCT campaign_id, measurement_window_id, measurement_window_start, measurement_window_end_exclusive
    FROM campaign_experiment_arms
    WHERE is_measurement_window_final_90d
)
SELECT
    campaign_id,
    measurement_window_id,
    assignment_arm,
    measurement_window_start,
    measurement_window_end_exclusive,
    count(*) AS assignments,
    count(*) FILTER (NOT is_mature) AS immature,
    count(*) FILTER (is_mature AND band < 0) AS converted_before,
    count(*) FILTER (is_mature AND band = 0) AS converted_0_30,
    count(*) FILTER (is_mature AND band = 1) AS converted_30_60,
    count(*) FILTER (is_mature AND band = 2) AS converted_60_90,
    count(*) FILTER (is_mature AND ifnull(band, 3) > 2) AS not_converted_90d,
    converted_0_30 / nullif(converted_0_30 + converted_30_60 + converted_60_90, 0) AS captured_share
FROM lags
JOIN final_windows USING (campaign_id, measurement_window_id)
GROUP BY 1, 2, 3, 4, 5
