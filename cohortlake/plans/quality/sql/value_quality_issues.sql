WITH campaign_numbers AS (
    SELECT ltrim(as_text(campaign_id), '0')
    FROM stg_dim_campaign WHERE regexp_full_match(as_text(campaign_id), '[0-9]+')
), cells AS (
    SELECT *, texts[column_name] AS text, texts['end_reason'] AS reason
    FROM (SELECT *, unnest(source_columns) AS column_name FROM all_deliveries)
)
SELECT
    source_table,
    raw_row_id,
    business_key,
    if(column_name = 'period_end_timestamp', 'period_end_timestamp,end_reason', column_name) AS column_name,
    CASE
        WHEN column_name = 'email' AND text IS NULL THEN 'missing_value'
        WHEN column_name IN ('email', 'clicks') AND trim(text, ' ') = '' THEN 'blank_value'
        WHEN column_name IN ('amount', 'spend') AND as_text(text) IS NOT NULL AND readings[column_name] IS NULL
            THEN 'invalid_numeric'
        WHEN column_name = 'period_end_timestamp' AND (as_text(text) IS NULL) <> (as_text(reason) IS NULL)
            THEN 'inconsistent_null_pair'
        WHEN column_name = 'campaign_id' AND source_table = 'fact_campaign_assignment'
            AND regexp_full_match(as_text(text), '[0-9]+') AND ltrim(as_text(text), '0') NOT IN (FROM campaign_numbers)
            THEN 'unknown_reference'
    END AS issue_code,
    if(column_name = 'period_end_timestamp', concat_ws('|', text, reason), text) AS raw_value,
    is_selected_delivery,
    source_s3_key,
    source_run_id
FROM cells
WHERE issue_code IS NOT NULL
