WITH rules (source_table, rule) AS (
    SELECT source_table, unnest(['null_key', 'repeated_key']) FROM source_table_columns
    UNION ALL VALUES
        ('dim_campaign', 'end_before_start'),
        ('fact_subscription_period', 'end_before_start'),
        ('fact_subscription_period', 'unpaired_end'),
        ('fact_campaign_assignment', 'exposed_before_assigned')
), examined AS (
    SELECT *, row_number() OVER (PARTITION BY source_table, is_current, typed_key) AS copy
    FROM (
        SELECT source_table, false AS is_current, typed_key, readings AS v FROM all_deliveries
        UNION ALL SELECT source_table, true, row_key, content::MAP(VARCHAR, VARCHAR) FROM current_rows
    )
), judged AS (
    SELECT
        source_table,
        rule,
        is_current,
        CASE rule
            WHEN 'null_key' THEN typed_key IS NULL
            WHEN 'repeated_key' THEN typed_key IS NOT NULL AND copy > 1
            WHEN 'end_before_start' THEN v['active_end_date']::DATE < v['active_start_date']::DATE
                OR v['period_end_timestamp']::TIMESTAMP < v['period_start_timestamp']::TIMESTAMP
            WHEN 'unpaired_end' THEN (v['period_end_timestamp'] IS NULL) <> (v['end_reason'] IS NULL)
            ELSE v['first_exposed_at']::TIMESTAMP < v['assigned_at']::TIMESTAMP
        END AS is_breach
    FROM rules
    LEFT JOIN examined USING (source_table)
)
SELECT
    source_table,
    rule,
    count(*) FILTER (NOT is_current) AS deliveries,
    count(*) FILTER (NOT is_current AND is_breach) AS delivery_breaches,
    count(*) FILTER (is_current) AS current_rows,
    count(*) FILTER (is_current AND is_breach) AS current_breaches
FROM judged
GROUP BY ALL
