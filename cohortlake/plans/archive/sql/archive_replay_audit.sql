WITH staged AS (
    SELECT source_table AS table_name, raw_row_id AS _raw_row_id, source_columns, texts AS held, source_s3_key AS page
    FROM all_deliveries
), verdicts AS (
    SELECT
        source_s3_key,
        CASE
            WHEN held IS NULL THEN 'unstaged'
            WHEN list_bool_and([held[name] IS NOT DISTINCT FROM (texts[name]) FOR name IN source_columns])
                THEN 'identical'
            ELSE 'conflicting'
        END AS verdict
    FROM archived_rows LEFT JOIN staged USING (table_name, _raw_row_id)
    UNION ALL
    SELECT source_s3_key, 'unarchived'
    FROM (SELECT table_name, _raw_row_id, page AS source_s3_key FROM staged)
    JOIN valid_pages USING (source_s3_key, table_name)
    ANTI JOIN archived_rows USING (source_s3_key, _raw_row_id)
), counts AS (
    SELECT source_s3_key, histogram(verdict) AS rows_by_verdict FROM verdicts GROUP BY source_s3_key
), archived AS (
    SELECT * FROM object_documents JOIN page_contract_check USING (source_s3_key) WHERE page_number IS NOT NULL
)
SELECT
    source_s3_key,
    ifnull(archived.table_name, entry.table_name) AS table_name,
    entry.source_s3_key IS NOT NULL AS in_manifest,
    CASE WHEN is_valid THEN 'valid' WHEN NOT is_valid THEN 'invalid' ELSE 'gone' END AS archive_state,
    if(is_valid, ifnull(rows_by_verdict['identical'], 0), NULL)::BIGINT AS identical_rows,
    if(is_valid, ifnull(rows_by_verdict['conflicting'], 0), NULL)::BIGINT AS conflicting_rows,
    if(is_valid, ifnull(rows_by_verdict['unstaged'], 0), NULL)::BIGINT AS unstaged_rows,
    if(is_valid, ifnull(rows_by_verdict['unarchived'], 0), NULL)::BIGINT AS unarchived_rows,
    CASE WHEN is_valid AND in_manifest THEN (
        archived.table_name = entry.table_name AND load_type = source_load_type AND run_id = source_run_id
        AND page_number = source_page_number AND since = source_cursor_start AND next_since = source_cursor_end
        AND row_count = source_row_count AND has_more = source_has_more
        AND epoch_us(archived.extracted_at) = epoch_us(entry.extracted_at)
    ) IS TRUE END AS manifest_matches
FROM archived
FULL JOIN etl_loaded_object AS entry USING (source_s3_key)
LEFT JOIN counts USING (source_s3_key)
