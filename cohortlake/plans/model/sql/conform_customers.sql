SELECT * EXCLUDE (extracted_at) REPLACE (
    CASE
        WHEN first_campaign_id IN (SELECT campaign_id FROM conform_campaigns) THEN first_campaign_id
        WHEN first_campaign_id IS NOT NULL THEN -1
    END AS first_campaign_id
)
FROM typed_customers
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY source_updated_at DESC NULLS LAST, extracted_at DESC, selected_raw_row_id::HUGEINT DESC
) = 1
