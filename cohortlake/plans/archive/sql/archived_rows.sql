-- Every row of every valid page, as texts by column, with its lineage.
SELECT
    table_name,
    row_position,
    element::MAP(VARCHAR, VARCHAR) AS texts,
    texts['_raw_row_id'] AS _raw_row_id,
    source_s3_key,
    run_id AS source_run_id,
    load_type AS source_load_type,
    page_number AS source_page_number,
    since AS source_cursor_start,
    next_since AS source_cursor_end,
    extracted_at
FROM valid_pages
JOIN page_elements USING (source_s3_key, table_name)
