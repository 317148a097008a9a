SELECT * EXCLUDE (extracted_at) REPLACE (
    CASE WHEN subscription_period_id IN (SELECT subscription_period_id FROM typed_periods)
        THEN subscription_period_id END AS subscription_period_id,
    CASE WHEN customer_id IN (SELECT customer_id FROM typed_customers) THEN customer_id END AS customer_id
)
FROM typed_payments
WHERE payment_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY payment_id
    ORDER BY ingested_at DESC NULLS LAST, extracted_at DESC, selected_raw_row_id::HUGEINT DESC
) = 1
