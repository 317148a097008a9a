SELECT
    *,
    if(missing_click_days = 0 AND impressions > 0, clicks / impressions, NULL) AS ctr,
    if(missing_click_days + missing_spend_days = 0 AND clicks > 0, spend::DOUBLE / clicks, NULL) AS cpc,
    if(missing_spend_days = 0, spend::DOUBLE / nullif(platform_attributed_conversions, 0), NULL) AS platform_cpa
FROM (
    SELECT
        CASE grouping(channel, campaign_id, month_start)
            WHEN 7 THEN 'total' WHEN 3 THEN 'channel' WHEN 5 THEN 'campaign' ELSE 'campaign_month'
        END AS level,
        channel,
        campaign_id,
        month_start,
        sum(impressions)::BIGINT AS impressions,
        sum(clicks)::BIGINT AS clicks,
        sum(spend)::DECIMAL(20, 2) AS spend,
        sum(platform_attributed_conversions)::BIGINT AS platform_attributed_conversions,
        count(*) - count(clicks) AS missing_click_days,
        count(*) - count(spend) AS missing_spend_days
    FROM (SELECT *, date_trunc('month', metric_date)::DATE AS month_start FROM conform_campaign_daily)
    JOIN conform_campaigns USING (campaign_id)
    GROUP BY GROUPING SETS ((), (channel), (campaign_id), (campaign_id, month_start))
)
