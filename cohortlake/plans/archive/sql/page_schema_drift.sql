WITH cells AS (
    SELECT
        *,
        unnest(if(json_type(element) = 'OBJECT', list_distinct(expected || json_keys(element)), ['__row__']))
            AS column_name
    FROM (
        SELECT *, list_append(source_columns, '_raw_row_id') AS expected
        FROM page_elements
        JOIN source_table_columns ON source_table = table_name
    )
), typed AS (
    SELECT *, json_type(element, '/' || column_name) AS found_type FROM cells
)
SELECT
    source_s3_key,
    table_name,
    column_name,
    CASE
        WHEN json_type(element) <> 'OBJECT' THEN 'not_object'
        WHEN column_name NOT IN expected THEN 'unexpected_column'
        WHEN found_type IS NULL THEN if(column_name = 'primary_conversion_event', NULL, 'missing_column')
        WHEN column_name <> '_raw_row_id' THEN if(found_type IN ('VARCHAR', 'NULL'), NULL, 'wrong_type')
        WHEN found_type NOT IN ('VARCHAR', 'BIGINT', 'UBIGINT')
            OR NOT regexp_full_match(element ->> '_raw_row_id', '[0-9]+')
            THEN 'wrong_type'
    END AS drift,
    count(*) AS affected_rows
FROM typed
WHERE drift IS NOT NULL
GROUP BY ALL
