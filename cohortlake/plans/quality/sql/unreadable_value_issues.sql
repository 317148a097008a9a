SELECT
    source_table,
    raw_row_id,
    business_key,
    column_name,
    CASE
        WHEN regexp_matches(column_name, '_date$') THEN 'invalid_date'
        WHEN regexp_matches(column_name, '_(timestamp|at)$') THEN 'invalid_timestamp'
        WHEN column_name IN (
            'is_paid_plan', 'channel', 'objective', 'primary_conversion_event', 'is_evergreen', 'email', 'state',
            'experience_level', 'initial_acquisition_channel', 'end_reason', 'payment_type', 'payment_status',
            'measurement_window_id', 'assignment_arm'
        ) THEN 'invalid_category'
        ELSE 'invalid_numeric'
    END AS issue_code,
    texts[column_name] AS raw_value,
    is_selected_delivery,
    source_s3_key,
    source_run_id
FROM (SELECT *, unnest(source_columns) AS column_name FROM all_deliveries)
WHERE as_text(raw_value) IS NOT NULL AND readings[ltrim(column_name, '_')] IS NULL
