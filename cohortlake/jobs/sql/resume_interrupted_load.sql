WITH interrupted AS (
    SELECT valid_pages.*, source_s3_key IN (SELECT source_s3_key FROM etl_loaded_object) AS is_committed
    FROM valid_pages
    JOIN run_acceptance USING (load_type, run_id)
    WHERE load_type = 'incremental' AND is_accepted
), chained AS (
    SELECT
        *,
        since IS NOT DISTINCT FROM lag(next_since, 1, last_cursor)
            OVER (PARTITION BY table_name, is_committed ORDER BY run_id, page_number) AS fits
    FROM (SELECT * FROM interrupted QUALIFY count(DISTINCT is_committed) OVER (PARTITION BY run_id) = 2)
    LEFT JOIN etl_watermark USING (table_name)
), pages AS (
    SELECT
        *,
        CASE
            WHEN is_committed THEN 'skipped'
            WHEN bool_and(fits) OVER (PARTITION BY table_name, is_committed ORDER BY run_id, page_number) THEN 'loaded'
            ELSE 'blocked'
        END AS status
    FROM chained
), first_copies AS (
    SELECT table_name, _raw_row_id, first(source_s3_key ORDER BY run_id, page_number) AS source_s3_key
    FROM pages
    JOIN archived_rows USING (source_s3_key, table_name)
    ANTI JOIN staged_ids USING (table_name, _raw_row_id)
    WHERE status = 'loaded'
    GROUP BY ALL
)
SELECT source_s3_key, table_name, run_id, page_number, status, row_count AS source_rows, count(_raw_row_id)
    AS rows_added
FROM pages
LEFT JOIN first_copies USING (source_s3_key, table_name)
GROUP BY ALL
