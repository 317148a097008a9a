WITH chains AS (
    SELECT
        load_type,
        run_id,
        table_name,
        count(*) AS n,
        count(*) FILTER (row_count = 0) AS empties,
        list(since ORDER BY page_number) AS starts,
        list(next_since ORDER BY page_number) AS ends,
        list(has_more ORDER BY page_number) AS flags
    FROM valid_pages
    GROUP BY ALL
)
SELECT
    load_type,
    run_id,
    table_name,
    ifnull(n, 0) AS valid_pages,
    ifnull(empties, 0) AS empty_pages,
    ifnull(len([i FOR i IN range(1, n) IF ends[i] <> starts[i + 1]]), 0) AS cursor_breaks,
    ifnull(len([i FOR i IN range(1, n + 1) IF flags[i] <> (i < n)]), 0) AS has_more_errors,
    starts[1] AS first_cursor,
    ends[-1] AS last_cursor,
    ifnull(ifnull(first_cursor, ending_cursor) = starting_cursor
        AND ifnull(last_cursor, starting_cursor) = ending_cursor, false)
        AS bounds_match,
    bounds_match AND cursor_breaks + has_more_errors + if(load_type = 'incremental', empty_pages, 0) = 0
        AS is_continuous
FROM archive_inventory
LEFT JOIN chains USING (load_type, run_id, table_name)
LEFT JOIN extract_runs USING (load_type, run_id, table_name)
