WITH pages AS (
    SELECT
        object_documents.*,
        CASE
            WHEN NOT is_accepted THEN 'rejected'
            WHEN source_s3_key IN (SELECT source_s3_key FROM etl_loaded_object) THEN 'skipped'
        END AS settled
    FROM object_documents
    JOIN run_acceptance USING (load_type, run_id)
    WHERE load_type = 'incremental' AND page_number IS NOT NULL
), chained AS (
    SELECT
        *,
        since IS NOT DISTINCT FROM lag(next_since, 1, last_cursor)
            OVER (PARTITION BY table_name, settled ORDER BY run_id, page_number) AS fits
    FROM pages
    LEFT JOIN etl_watermark USING (table_name)
)
SELECT
    source_s3_key,
    table_name,
    run_id,
    page_number,
    ifnull(
        settled,
        if(bool_and(fits) OVER (PARTITION BY table_name, settled ORDER BY run_id, page_number), 'loaded', 'blocked')
    ) AS status
FROM chained
