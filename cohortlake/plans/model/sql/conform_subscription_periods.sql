SELECT * EXCLUDE (extracted_at) REPLACE (
    CASE WHEN customer_id IN (SELECT customer_id FROM typed_customers) THEN customer_id END AS customer_id,
    CASE WHEN plan_id IN (SELECT plan_id FROM typed_plans) THEN plan_id END AS plan_id,
    CASE WHEN end_reason IS NOT NULL THEN period_end_timestamp END AS period_end_timestamp,
    CASE WHEN period_end_timestamp IS NOT NULL THEN end_reason END AS end_reason
)
FROM typed_periods
WHERE subscription_period_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY subscription_period_id
    ORDER BY source_updated_at DESC NULLS LAST, extracted_at DESC, selected_raw_row_id::HUGEINT DESC
) = 1
