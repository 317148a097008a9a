SELECT
    source_table AS table_name,
    count(status) AS discovered_pages,
    count(*) FILTER (status = 'loaded') AS loaded_pages,
    count(*) FILTER (status = 'skipped') AS skipped_pages,
    count(*) FILTER (status = 'blocked') AS blocked_pages,
    ifnull(sum(row_count) FILTER (status <> 'blocked'), 0)::BIGINT AS source_rows,
    ifnull(any_value(added), 0) AS rows_added,
    ifnull(any_value(held), 0) + rows_added AS staging_rows,
    previous_cursor AS starting_cursor,
    last_cursor AS final_cursor
FROM (SELECT source_table, source_table AS table_name FROM source_table_columns)
LEFT JOIN (
    SELECT table_name, status, row_count
    FROM page_load_status
    JOIN valid_pages USING (source_s3_key, table_name)
    WHERE status <> 'rejected'
) USING (table_name)
LEFT JOIN (SELECT table_name, count(*) AS added FROM newly_staged_rows GROUP BY ALL) USING (table_name)
LEFT JOIN (SELECT table_name, count(*) AS held FROM staged_ids GROUP BY ALL) USING (table_name)
LEFT JOIN watermark_advance USING (table_name)
GROUP BY source_table, previous_cursor, last_cursor
