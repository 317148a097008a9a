SELECT * FROM value_quality_issues
UNION ALL SELECT * FROM exact_duplicate_deliveries
UNION ALL SELECT * FROM superseded_deliveries
