SELECT
    campaign_id,
    date_trunc('month', metric_date)::DATE AS month_start,
    count(*) AS reported_days,
    sum(impressions)::BIGINT AS impressions,
    sum(clicks)::BIGINT AS clicks,
    sum(spend)::DECIMAL(20, 2) AS spend,
    sum(platform_attributed_conversions)::BIGINT AS platform_attributed_conversions,
    count(*) - count(spend) AS missing_spend_days
FROM conform_campaign_daily
GROUP BY ALL
