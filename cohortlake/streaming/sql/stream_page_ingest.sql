SELECT
    table_name,
    count(row_count) AS applied_pages,
    count(*) - count(row_count) AS rejected_objects,
    ifnull(sum(row_count), 0)::BIGINT AS source_rows,
    ifnull(any_value(ids), 0) AS staging_rows,
    max(next_since) AS greatest_cursor
FROM object_keys
LEFT JOIN valid_pages USING (source_s3_key, table_name)
LEFT JOIN (SELECT table_name, count(DISTINCT _raw_row_id) AS ids FROM archived_rows GROUP BY ALL) USING (table_name)
GROUP BY ALL
