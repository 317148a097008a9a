-- The rows that an incremental load adds to staging.
SELECT DISTINCT ON (table_name, _raw_row_id) archived_rows.*
FROM archived_rows
JOIN page_load_status USING (source_s3_key, table_name)
ANTI JOIN staged_ids USING (table_name, _raw_row_id)
WHERE status = 'loaded'
ORDER BY table_name, _raw_row_id, source_run_id, source_page_number, row_position
