WITH cells AS (
    SELECT source_table, raw_row_id, column_name, texts[column_name] AS text
    FROM (SELECT *, unnest(source_columns) AS column_name FROM all_deliveries)
)
SELECT
    source_table,
    column_name,
    count(raw_row_id) AS deliveries,
    count(raw_row_id) - count(text) AS null_values,
    count(text) - count(as_text(text)) AS blank_values,
    count(DISTINCT text) FILTER (as_text(text) IS NOT NULL) AS raw_labels,
    count(DISTINCT translate(as_text(text), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))
        AS normalized_labels,
    max(length(text))::INT AS max_length
FROM (SELECT source_table, unnest(source_columns) AS column_name FROM source_table_columns)
LEFT JOIN cells USING (source_table, column_name)
GROUP BY ALL
