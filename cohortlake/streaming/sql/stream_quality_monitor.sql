SELECT
    source_table,
    readings['generated_for_date']::DATE AS generated_for_date,
    count(DISTINCT raw_row_id) AS deliveries,
    count(DISTINCT raw_row_id) FILTER (issue_code IS NOT NULL) AS flagged_deliveries,
    count(issue_code) AS issue_records,
    min(extracted_at) AS first_extracted_at,
    max(extracted_at) AS last_extracted_at
FROM all_deliveries
LEFT JOIN value_quality_issues USING (source_table, raw_row_id)
WHERE source_table NOT IN ('dim_plan', 'dim_campaign')
GROUP BY ALL
