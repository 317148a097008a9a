WITH pointers AS (
    SELECT links.*, raw_row_id, texts[column_name] AS text, readings[column_name] AS value
    FROM (VALUES
        ('dim_customer', 'first_campaign_id', 'dim_campaign'),
        ('fact_subscription_period', 'customer_id', 'dim_customer'),
        ('fact_subscription_period', 'plan_id', 'dim_plan'),
        ('fact_payment', 'subscription_period_id', 'fact_subscription_period'),
        ('fact_payment', 'customer_id', 'dim_customer'),
        ('fact_campaign_daily', 'campaign_id', 'dim_campaign'),
        ('fact_campaign_assignment', 'campaign_id', 'dim_campaign'),
        ('fact_campaign_assignment', 'customer_id', 'dim_customer')
    ) AS links (source_table, column_name, parent)
    LEFT JOIN all_deliveries USING (source_table)
)
SELECT
    pointers.source_table,
    column_name,
    count(pointers.raw_row_id) AS deliveries,
    count(pointers.raw_row_id) - count(as_text(text)) AS absent,
    count(as_text(text)) - count(value) AS unreadable,
    count(value) - count(row_key) AS unmatched,
    count(row_key) AS matched,
    count(DISTINCT value) - count(DISTINCT row_key) AS distinct_unmatched_keys
FROM pointers
LEFT JOIN current_rows ON current_rows.source_table = parent AND row_key = value
GROUP BY ALL
