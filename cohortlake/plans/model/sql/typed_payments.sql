-- Every payment delivery, with each column read alone.
SELECT
    as_text(payment_id) AS payment_id,
    as_text(subscription_period_id) AS subscription_period_id,
    nullif(as_digits(customer_id), 0) AS customer_id,
    as_time(payment_timestamp) AS payment_timestamp,
    TRY_CAST(as_cents(amount) AS DECIMAL(10, 2)) AS amount,
    CASE WHEN as_label(payment_type) IN ('initial', 'renewal', 'retry', 'refund')
        THEN as_label(payment_type) END AS payment_type,
    CASE WHEN as_label(payment_status) IN ('failed', 'succeeded') THEN as_label(payment_status) END AS payment_status,
    TRY_CAST(nullif(as_digits(attempt_number), 0) AS INT) AS attempt_number,
    as_time(ingested_at) AS ingested_at,
    as_date(_generated_for_date) AS generated_for_date,
    _raw_row_id AS selected_raw_row_id,
    source_s3_key,
    source_run_id,
    extracted_at
FROM stg_fact_payment
