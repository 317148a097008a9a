-- Every delivery of daily ad figures, with each column read alone.
SELECT
    as_date(metric_date) AS metric_date,
    TRY_CAST(nullif(as_digits(campaign_id), 0) AS INT) AS campaign_id,
    as_digits(impressions) AS impressions,
    as_digits(clicks) AS clicks,
    CASE WHEN as_cents(spend) >= 0 THEN TRY_CAST(as_cents(spend) AS DECIMAL(12, 2)) END AS spend,
    as_digits(platform_attributed_conversions) AS platform_attributed_conversions,
    as_time(ingested_at) AS ingested_at,
    as_date(_generated_for_date) AS generated_for_date,
    _raw_row_id AS selected_raw_row_id,
    source_s3_key,
    source_run_id,
    extracted_at
FROM stg_fact_campaign_daily
