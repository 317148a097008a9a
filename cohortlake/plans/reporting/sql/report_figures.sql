-- The figures that restatements compare: one row per report row and metric.
WITH figures AS (
    SELECT month_start AS day,
        (initial_acquisition_channel, first_campaign_id, initial_paid_plan_id)::TEXT AS row_key,
        MAP {'new_paid_customers': new_paid_customers}::MAP(VARCHAR, DECIMAL(20, 2)) AS metrics
    FROM new_paid_customers_monthly
    UNION ALL
    SELECT month_start,
        (opening_plan_id, paid_cohort_month)::TEXT
            || (initial_acquisition_channel, first_campaign_id, state, experience_level)::TEXT,
        MAP {'opening_paid_customers': opening_paid_customers, 'churned_paid_customers': churned_paid_customers}
    FROM monthly_paid_movement
    UNION ALL
    SELECT failure_month,
        (plan_id, starting_payment_type, initial_acquisition_channel, first_campaign_id, state, experience_level)::TEXT,
        MAP {'failed_billing_episodes': failed_billing_episodes, 'recovered_episodes': recovered_episodes}
    FROM payment_recovery_report
    UNION ALL
    SELECT month_start, customer_id::VARCHAR,
        MAP {'effective_net_revenue': effective_net_revenue, 'realized_contribution': realized_contribution}
    FROM customer_value_report
    UNION ALL
    SELECT metric_date, campaign_id::VARCHAR, MAP {'spend': spend} FROM campaign_daily_performance
)
SELECT day, row_key, unnest(map_keys(metrics)) AS metric, unnest(map_values(metrics)) AS value
FROM figures
