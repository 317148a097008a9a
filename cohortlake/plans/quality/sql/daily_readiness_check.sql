WITH staged AS (
    SELECT table_name, count(*) AS n, count(DISTINCT _raw_row_id) AS ids, count(*) - count(source_run_id) AS orphans
    FROM staged_ids
    LEFT JOIN etl_loaded_object USING (table_name, source_s3_key)
    GROUP BY ALL
), listed AS (
    SELECT table_name, count(*) AS objects, sum(source_row_count) AS listed_rows, max(source_cursor_end) AS cursor_end
    FROM etl_loaded_object
    GROUP BY ALL
)
SELECT
    table_name,
    ifnull(n, 0) AS row_count,
    ifnull(ids, 0) AS distinct_raw_row_ids,
    ifnull(orphans, 0) AS rows_without_manifest,
    ifnull(objects, 0) AS manifest_objects,
    ifnull(listed_rows, 0)::BIGINT AS manifest_source_rows,
    ifnull(cursor_end, 0) AS maximum_loaded_cursor,
    last_cursor AS watermark,
    ifnull(n = ids AND orphans = 0 AND listed_rows >= n AND last_cursor >= 0 AND last_cursor = cursor_end, false)
        AS is_ready
FROM (SELECT source_table AS table_name FROM source_table_columns)
FULL JOIN etl_watermark USING (table_name)
LEFT JOIN staged USING (table_name)
LEFT JOIN listed USING (table_name)
