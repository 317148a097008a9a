-- Every subscription period delivery, with each column read alone.
SELECT
    as_text(subscription_period_id) AS subscription_period_id,
    nullif(as_digits(customer_id), 0) AS customer_id,
    TRY_CAST(nullif(as_digits(plan_id), 0) AS SMALLINT) AS plan_id,
    as_time(period_start_timestamp) AS period_start_timestamp,
    as_time(period_end_timestamp) AS period_end_timestamp,
    CASE WHEN as_label(end_reason) IN ('cancellation', 'downgrade', 'move to free', 'upgrade')
        THEN as_label(end_reason) END AS end_reason,
    as_time(source_updated_at) AS source_updated_at,
    as_date(_generated_for_date) AS generated_for_date,
    _raw_row_id AS selected_raw_row_id,
    source_s3_key,
    source_run_id,
    extracted_at
FROM stg_fact_subscription_period
