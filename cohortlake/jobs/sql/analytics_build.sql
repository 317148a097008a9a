WITH counts (item_type, item, row_count) AS (
    SELECT 'table', source_table, count(row_key)
    FROM source_table_columns LEFT JOIN current_rows USING (source_table) GROUP BY ALL
    UNION ALL SELECT 'table', 'data_quality_issue', count(*) FROM issue_ledger
    UNION ALL SELECT 'issue_code', issue_code, count(*) FROM issue_ledger GROUP BY ALL
)
SELECT
    *,
    (SELECT bool_and(is_ready) FROM daily_readiness_check)
        AND (SELECT count(DISTINCT source_table) = 7 FROM current_rows)
        AS published
FROM counts
