SELECT
    row_position,
    _raw_row_id,
    texts['_generated_for_date'] AS _generated_for_date,
    texts['assignment_id'] AS assignment_id,
    texts['campaign_id'] AS campaign_id,
    texts['measurement_window_id'] AS measurement_window_id,
    texts['prospect_key'] AS prospect_key,
    texts['customer_id'] AS customer_id,
    texts['assignment_arm'] AS assignment_arm,
    texts['assigned_at'] AS assigned_at,
    texts['first_exposed_at'] AS first_exposed_at,
    texts['source_updated_at'] AS source_updated_at,
    COLUMNS('^source_'),
    extracted_at
FROM archived_rows
WHERE table_name = 'fact_campaign_assignment'
