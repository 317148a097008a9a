WITH offers AS (
    SELECT load_type, run_id, table_name FROM extract_runs
    UNION
    SELECT split_part(source_s3_key, '/', 2), split_part(source_s3_key, '/', 5)[8:], split_part(source_s3_key, '/', 3)
    FROM raw_pages
    WHERE regexp_full_match(
        source_s3_key,
        'raw/(historical|incremental)/[a-z][a-z0-9_]*/'
            || 'extract_date=\d{4}-\d\d-\d\d/run_id=\d{8}T\d{12}Z/page-\d{5}\.json'
    )
), declared AS (
    SELECT DISTINCT load_type, run_id, source_table AS table_name FROM offers CROSS JOIN source_table_columns
), changes AS (
    SELECT 'unexpected_table' AS change, table_name, NULL::VARCHAR AS column_name, load_type, run_id
    FROM offers ANTI JOIN declared USING (load_type, run_id, table_name)
    UNION ALL
    SELECT 'missing_table', table_name, NULL, load_type, run_id
    FROM declared ANTI JOIN offers USING (load_type, run_id, table_name)
    UNION ALL
    SELECT drift, table_name, column_name, load_type, run_id
    FROM page_schema_drift JOIN object_keys USING (source_s3_key, table_name)
    WHERE drift IN ('missing_column', 'unexpected_column')
)
SELECT
    change,
    table_name,
    column_name,
    count(DISTINCT (load_type, run_id)) AS affected_runs,
    min(run_id) AS first_run_id,
    max(run_id) AS last_run_id,
    last_run_id = (SELECT max(run_id) FROM offers) AS in_latest_run
FROM changes
GROUP BY 1, 2, 3
