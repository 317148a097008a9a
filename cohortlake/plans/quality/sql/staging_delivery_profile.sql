SELECT
    source_table,
    count(raw_row_id) AS staging_rows,
    count(raw_row_id) - count(typed_key) AS keyless_rows,
    count(DISTINCT typed_key) AS business_keys,
    count(typed_key) - business_keys AS excess_deliveries,
    count(typed_key) - count(DISTINCT content) FILTER (typed_key IS NOT NULL) AS exact_duplicate_excess,
    excess_deliveries - exact_duplicate_excess AS changed_excess,
    ifnull(max(copies), 0) AS max_deliveries_per_key
FROM source_table_columns
LEFT JOIN (
    SELECT
        source_table,
        raw_row_id,
        typed_key,
        [texts[name] FOR name IN source_columns] AS content,
        count(typed_key) OVER (PARTITION BY source_table, typed_key) AS copies
    FROM all_deliveries
) USING (source_table)
GROUP BY source_table
