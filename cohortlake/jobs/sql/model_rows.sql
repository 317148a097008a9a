-- The rows of all eight model tables, as JSON by key.
SELECT source_table AS table_name, row_key, content FROM current_rows
UNION ALL
SELECT 'data_quality_issue', concat_ws('|', source_table, raw_row_id, column_name, issue_code), to_json(issue)
FROM issue_ledger AS issue
