SELECT * EXCLUDE (extracted_at)
FROM (
    SELECT * REPLACE (if(campaign_id IN (SELECT campaign_id FROM conform_campaigns), campaign_id, -1) AS campaign_id)
    FROM typed_campaign_days
    WHERE metric_date IS NOT NULL AND campaign_id IS NOT NULL
)
QUALIFY row_number() OVER (
    PARTITION BY metric_date, campaign_id
    ORDER BY
        impressions IS NULL OR clicks IS NULL OR spend IS NULL
            OR platform_attributed_conversions IS NULL OR ingested_at IS NULL,
        generated_for_date DESC NULLS LAST, ingested_at DESC NULLS LAST,
        extracted_at DESC, selected_raw_row_id::HUGEINT DESC
) = 1
