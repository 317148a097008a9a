-- The raw id, page and load type of every staged delivery.
SELECT 'dim_plan' AS table_name, _raw_row_id, source_s3_key, source_load_type FROM stg_dim_plan
UNION ALL SELECT 'dim_campaign', _raw_row_id, source_s3_key, source_load_type FROM stg_dim_campaign
UNION ALL SELECT 'dim_customer', _raw_row_id, source_s3_key, source_load_type FROM stg_dim_customer
UNION ALL SELECT 'fact_subscription_period', _raw_row_id, source_s3_key, source_load_type
FROM stg_fact_subscription_period
UNION ALL SELECT 'fact_payment', _raw_row_id, source_s3_key, source_load_type FROM stg_fact_payment
UNION ALL SELECT 'fact_campaign_daily', _raw_row_id, source_s3_key, source_load_type FROM stg_fact_campaign_daily
UNION ALL SELECT 'fact_campaign_assignment', _raw_row_id, source_s3_key, source_load_type
FROM stg_fact_campaign_assignment
