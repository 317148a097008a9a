SELECT
    table_name,
    count(was) AS rows_before,
    count(now) FILTER (was IS NULL) AS inserted,
    count(*) FILTER (now <> was) AS updated,
    rows_before - updated AS unchanged,
    count(row_key) AS rows_after
FROM (SELECT source_table AS table_name FROM source_table_columns UNION ALL SELECT 'data_quality_issue')
LEFT JOIN (
    SELECT table_name, row_key, older.content AS was, newer.content AS now
    FROM historical.model_rows AS older
    FULL JOIN model_rows AS newer USING (table_name, row_key)
) USING (table_name)
GROUP BY table_name
