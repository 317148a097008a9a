SELECT * EXCLUDE (loaded_at) REPLACE (make_timestamp(epoch_us(extracted_at)) AS extracted_at)
FROM stg_fact_payment
UNION ALL
SELECT
    _raw_row_id,
    texts['_generated_for_date'] AS _generated_for_date,
    texts['payment_id'] AS payment_id,
    texts['subscription_period_id'] AS subscription_period_id,
    texts['customer_id'] AS customer_id,
    texts['payment_timestamp'] AS payment_timestamp,
    texts['amount'] AS amount,
    texts['payment_type'] AS payment_type,
    texts['payment_status'] AS payment_status,
    texts['attempt_number'] AS attempt_number,
    texts['ingested_at'] AS ingested_at,
    COLUMNS('^source_'),
    extracted_at
FROM newly_staged_rows
WHERE table_name = 'fact_payment'
