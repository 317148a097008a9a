SELECT
    metric_date,
    campaign_id,
    COLUMNS(['campaign_name', 'channel', 'objective', 'primary_conversion_event']),
    COLUMNS(['impressions', 'clicks', 'spend', 'platform_attributed_conversions']),
    clicks IS NULL AS is_clicks_missing,
    spend IS NULL AS is_spend_missing,
    metric_date <= (SELECT data_through_date FROM reporting_cutoff) AS is_complete_date,
    if(impressions > 0, clicks / impressions, NULL) AS click_through_rate,
    if(clicks > 0, spend::DOUBLE / clicks, NULL) AS cost_per_click,
    if(platform_attributed_conversions > 0, spend::DOUBLE / platform_attributed_conversions, NULL)
        AS platform_cost_per_attributed_conversion
FROM conform_campaign_daily
JOIN conform_campaigns USING (campaign_id)
