SELECT
    source_table,
    raw_row_id,
    business_key,
    '__row__' AS column_name,
    'exact_duplicate' AS issue_code,
    NULL::VARCHAR AS raw_value,
    false AS is_selected_delivery,
    source_s3_key,
    source_run_id
FROM all_deliveries
QUALIFY row_number() OVER (
    PARTITION BY source_table, [texts[name] FOR name IN source_columns IF name <> 'primary_conversion_event']
    ORDER BY extracted_at DESC, raw_row_id::HUGEINT DESC
) > 1
