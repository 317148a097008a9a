WITH extremes AS (
    SELECT
        table_name,
        last(page ORDER BY page.run_id, page.page_number) FILTER (status = 'loaded') AS loaded,
        first(page ORDER BY page.run_id, page.page_number) FILTER (status = 'blocked') AS blocked
    FROM valid_pages AS page
    JOIN page_load_status USING (source_s3_key, table_name)
    GROUP BY ALL
), advanced AS (
    SELECT
        table_name,
        mark.last_cursor AS previous_cursor,
        ifnull(loaded.next_since, mark.last_cursor) AS last_cursor,
        ifnull(loaded.run_id, last_successful_run_id) AS run_id,
        ifnull(loaded.source_s3_key, last_successful_s3_key) AS last_successful_s3_key,
        blocked
    FROM etl_watermark AS mark
    JOIN source_table_columns ON source_table = table_name
    LEFT JOIN extremes USING (table_name)
)
SELECT
    table_name,
    previous_cursor,
    last_cursor,
    run_id AS last_successful_run_id,
    last_successful_s3_key,
    ending_cursor AS expected_cursor,
    last_cursor = ending_cursor AS matches_extraction,
    blocked.source_s3_key AS mismatch_s3_key,
    blocked.since AS mismatch_cursor
FROM advanced
LEFT JOIN extract_runs USING (table_name, run_id)
