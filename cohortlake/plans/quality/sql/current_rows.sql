-- Every current row of every table, as JSON, with its key and the delivery that it comes from.
SELECT 'dim_plan' AS source_table, plan_id::VARCHAR AS row_key, selected_raw_row_id AS raw_row_id, to_json(t) AS content
FROM conform_plans AS t
UNION ALL SELECT 'dim_campaign', campaign_id::VARCHAR, selected_raw_row_id, to_json(t) FROM conform_campaigns AS t
UNION ALL SELECT 'dim_customer', customer_id::VARCHAR, selected_raw_row_id, to_json(t) FROM conform_customers AS t
UNION ALL SELECT 'fact_subscription_period', subscription_period_id, selected_raw_row_id, to_json(t)
FROM conform_subscription_periods AS t
UNION ALL SELECT 'fact_payment', payment_id, selected_raw_row_id, to_json(t) FROM conform_payments AS t
UNION ALL SELECT 'fact_campaign_daily', concat(metric_date, '|', campaign_id), selected_raw_row_id, to_json(t)
FROM conform_campaign_daily AS t
UNION ALL SELECT 'fact_campaign_assignment', assignment_id, selected_raw_row_id, to_json(t)
FROM conform_assignments AS t
