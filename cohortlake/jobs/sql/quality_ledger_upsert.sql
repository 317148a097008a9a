SELECT DISTINCT ON (source_table, raw_row_id, column_name, issue_code) *
FROM (
    SELECT *, TIMESTAMP '2026-11-01' AS detected_at FROM historical.issue_ledger
    UNION ALL
    SELECT *, TIMESTAMP '2026-11-02' FROM (SELECT * FROM issue_ledger EXCEPT SELECT * FROM historical.issue_ledger)
)
ORDER BY detected_at DESC
