SELECT
    load_type,
    run_id,
    table_name,
    page_count::BIGINT AS expected_pages,
    ifnull(len(numbers), 0) AS found_pages,
    ifnull(objects, 0) - found_pages AS stray_objects,
    ifnull(numbers = range(1, found_pages + 1), true) AS is_contiguous,
    ifnull(found_pages = page_count, false) AND is_contiguous AND stray_objects = 0
        AND NOT (load_type = 'historical' AND found_pages = 0) AS is_complete
FROM (
    SELECT
        load_type,
        run_id,
        table_name,
        count(*) AS objects,
        list(page_number ORDER BY page_number) FILTER (page_number IS NOT NULL) AS numbers
    FROM object_keys
    WHERE table_name IS NOT NULL
    GROUP BY ALL
)
FULL JOIN extract_runs USING (load_type, run_id, table_name)
