SELECT
    (SELECT data_through_date FROM reporting_cutoff) AS data_through_date,
    acquired.new_paid_customers,
    realized_contribution,
    paid_churn_rate,
    opening_paid_snapshot,
    (SELECT paid_retention_rate FROM retention_measures WHERE level = 'tenure' AND month_number = 12)
        AS retention_rate_month_12,
    payment_recovery_rate,
    portfolio.expected_12m_paid_clv,
    incremental_conversion_lift,
    estimated_incremental_customers
FROM acquisition_value_measures AS acquired
JOIN churn_measures USING (level)
JOIN recovery_measures USING (level)
JOIN portfolio_clv_measures AS portfolio USING (level)
JOIN incrementality_measures USING (level)
WHERE level = 'total' AND selection = 'all'
