SELECT *, greatest(faulty_pages, incomplete_tables, discontinuous_tables) = 0 AS is_accepted
FROM (
    SELECT
        load_type,
        run_id,
        sum(listed.found_pages)::BIGINT AS found_pages,
        sum(listed.found_pages - chained.valid_pages)::BIGINT AS faulty_pages,
        ifnull(any_value(delivered), 0)::BIGINT AS source_rows,
        7 - count(source_table) FILTER (is_complete) AS incomplete_tables,
        7 - count(source_table) FILTER (is_continuous) AS discontinuous_tables
    FROM archive_inventory AS listed
    JOIN run_cursor_check AS chained USING (load_type, run_id, table_name)
    LEFT JOIN source_table_columns ON source_table = table_name
    LEFT JOIN (SELECT load_type, run_id, sum(row_count) AS delivered FROM valid_pages GROUP BY ALL)
        USING (load_type, run_id)
    GROUP BY ALL
)
