SELECT
    source_table,
    loser.raw_row_id,
    business_key,
    '__row__' AS column_name,
    'superseded_delivery' AS issue_code,
    NULL::VARCHAR AS raw_value,
    false AS is_selected_delivery,
    source_s3_key,
    source_run_id
FROM all_deliveries AS loser
JOIN current_rows AS winner USING (source_table)
WHERE row_key = typed_key AND winner.raw_row_id <> loser.raw_row_id
