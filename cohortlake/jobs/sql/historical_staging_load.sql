WITH chained AS (
    SELECT valid_pages.*, since = lag(next_since, 1, 0)
        OVER (PARTITION BY table_name ORDER BY run_id, page_number) AS fits
    FROM valid_pages
    JOIN run_acceptance USING (load_type, run_id)
    WHERE load_type = 'historical' AND is_accepted
), pages AS (
    SELECT *, bool_and(fits) OVER (PARTITION BY table_name ORDER BY run_id, page_number) AS is_loaded FROM chained
), stored AS (
    SELECT table_name, count(DISTINCT _raw_row_id) AS ids
    FROM pages
    JOIN archived_rows USING (source_s3_key, table_name)
    WHERE is_loaded
    GROUP BY ALL
)
SELECT
    table_name,
    count(is_loaded) AS discovered_pages,
    count(*) FILTER (is_loaded) AS loaded_pages,
    count(*) FILTER (NOT is_loaded) AS blocked_pages,
    ifnull(sum(row_count) FILTER (is_loaded), 0)::BIGINT AS source_rows,
    ifnull(any_value(ids), 0) AS staging_rows,
    ifnull(max(next_since) FILTER (is_loaded), 0) AS final_cursor
FROM (SELECT source_table AS table_name FROM source_table_columns)
LEFT JOIN pages USING (table_name)
LEFT JOIN stored USING (table_name)
GROUP BY ALL
