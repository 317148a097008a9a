-- The data quality report without its detection times, which depend on when it runs.
SELECT
    source_table,
    issue_code,
    is_selected_delivery,
    count(*) AS issue_records,
    count(DISTINCT raw_row_id) AS impacted_raw_rows
FROM issue_ledger
GROUP BY ALL
