SELECT * EXCLUDE (extracted_at)
FROM typed_campaigns
WHERE campaign_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY campaign_id
    ORDER BY generated_for_date DESC NULLS LAST, extracted_at DESC, selected_raw_row_id::HUGEINT DESC
) = 1
UNION ALL
SELECT
    -1, 'Unknown Campaign', 'unknown', 'unknown', 'unknown', DATE '1900-01-01', NULL, 0::DECIMAL(5, 4), false,
    DATE '1900-01-01', '__unknown__', '__synthetic__', '__synthetic__'
