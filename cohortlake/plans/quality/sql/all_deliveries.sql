-- Every delivery of every table: its texts by column, the columns that read as null, its key, and whether it won.
WITH paired AS (
    SELECT 'dim_plan' AS source_table, to_json(raw) AS raw, to_json(typed) AS typed, ['plan_id'] AS key_columns
    FROM stg_dim_plan AS raw JOIN typed_plans AS typed ON _raw_row_id = selected_raw_row_id
    UNION ALL SELECT 'dim_campaign', to_json(raw), to_json(typed), ['campaign_id']
    FROM stg_dim_campaign AS raw JOIN typed_campaigns AS typed ON _raw_row_id = selected_raw_row_id
    UNION ALL SELECT 'dim_customer', to_json(raw), to_json(typed), ['customer_id']
    FROM stg_dim_customer AS raw JOIN typed_customers AS typed ON _raw_row_id = selected_raw_row_id
    UNION ALL SELECT 'fact_subscription_period', to_json(raw), to_json(typed), ['subscription_period_id']
    FROM stg_fact_subscription_period AS raw JOIN typed_periods AS typed ON _raw_row_id = selected_raw_row_id
    UNION ALL SELECT 'fact_payment', to_json(raw), to_json(typed), ['payment_id']
    FROM stg_fact_payment AS raw JOIN typed_payments AS typed ON _raw_row_id = selected_raw_row_id
    UNION ALL SELECT 'fact_campaign_daily', to_json(raw), to_json(typed), ['metric_date', 'campaign_id']
    FROM stg_fact_campaign_daily AS raw JOIN typed_campaign_days AS typed ON _raw_row_id = selected_raw_row_id
    UNION ALL SELECT 'fact_campaign_assignment', to_json(raw), to_json(typed), ['assignment_id']
    FROM stg_fact_campaign_assignment AS raw JOIN typed_assignments AS typed ON _raw_row_id = selected_raw_row_id
), mapped AS (
    SELECT
        source_table,
        key_columns,
        raw::MAP(VARCHAR, VARCHAR) AS texts,
        typed::MAP(VARCHAR, VARCHAR) AS readings,
        map_keys(texts)[2:-9] AS source_columns,
        texts['_raw_row_id'] AS raw_row_id
    FROM paired
)
SELECT
    source_table,
    raw_row_id,
    if(
        len(key_columns) = 1,
        ifnull(trim(texts[key_columns[1]], ' '), '<null>'),
        concat_ws('|', trim(texts['metric_date'], ' '), trim(texts['campaign_id'], ' '))
    ) AS business_key,
    if(len(key_columns) = 1, readings[key_columns[1]], readings['metric_date'] || '|' || readings['campaign_id'])
        AS typed_key,
    source_columns,
    texts,
    readings,
    row_key IS NOT NULL AS is_selected_delivery,
    texts['source_s3_key'] AS source_s3_key,
    texts['source_run_id'] AS source_run_id,
    texts['source_load_type'] AS source_load_type,
    make_timestamp(epoch_us(texts['extracted_at']::TIMESTAMPTZ)) AS extracted_at
FROM mapped
LEFT JOIN current_rows USING (source_table, raw_row_id)
