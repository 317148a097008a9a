WITH claims AS (
    SELECT 'model' AS layer, source_table, raw_row_id FROM current_rows WHERE raw_row_id <> '__unknown__'
    UNION ALL SELECT 'ledger', source_table, raw_row_id FROM issue_ledger
), cases AS (
    SELECT *, unnest(['full', 'restored']) AS staging_state
    FROM (SELECT source_table, unnest(['model', 'ledger']) AS layer FROM source_table_columns)
)
SELECT
    staging_state,
    layer,
    source_table,
    count(claims.raw_row_id) AS rows_checked,
    rows_checked - count(source_load_type) FILTER (staging_state = 'full' OR source_load_type = 'historical')
        AS rows_untraced
FROM cases
LEFT JOIN claims USING (layer, source_table)
LEFT JOIN all_deliveries USING (source_table, raw_row_id)
GROUP BY staging_state, layer, source_table
