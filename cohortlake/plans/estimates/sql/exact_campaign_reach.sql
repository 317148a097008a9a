-- The counts that approx_campaign_reach estimates.
SELECT
    ['channel_window', 'channel', 'window', 'total'][grouping(channel, measurement_window_id) + 1] AS level,
    channel,
    measurement_window_id,
    count(*) AS assignments,
    count(DISTINCT prospect_key) AS assigned_people,
    count(DISTINCT prospect_key) FILTER (first_exposed_at IS NOT NULL) AS exposed_people
FROM conform_assignments
JOIN conform_campaigns USING (campaign_id)
WHERE campaign_id <> -1
GROUP BY CUBE (channel, measurement_window_id)
