SELECT * EXCLUDE (extracted_at) REPLACE (
    if(campaign_id IN (SELECT campaign_id FROM conform_campaigns), campaign_id, -1) AS campaign_id,
    CASE WHEN customer_id IN (SELECT customer_id FROM typed_customers) THEN customer_id END AS customer_id,
    CASE WHEN assigned_at IS NULL OR assigned_at <= first_exposed_at THEN first_exposed_at END AS first_exposed_at
)
FROM typed_assignments
WHERE assignment_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY assignment_id
    ORDER BY source_updated_at DESC NULLS LAST, extracted_at DESC, selected_raw_row_id::HUGEINT DESC
) = 1
