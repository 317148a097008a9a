SELECT
    source_table AS table_name,
    '20261103T060000000000Z' AS run_id,
    committed AS starting_cursor,
    ifnull(max(cursor), 0) AS ending_cursor,
    (count(*) FILTER (cursor > committed) + 999) // 1000 AS page_count,
    count(*) FILTER (cursor > committed) AS source_row_count
FROM (
    SELECT
        source_table,
        _raw_row_id::BIGINT AS cursor,
        max(if(source_load_type = 'historical', cursor, 0)) OVER (PARTITION BY source_table) AS committed
    FROM source_table_columns
    LEFT JOIN staged_ids ON table_name = source_table
)
GROUP BY source_table, committed
