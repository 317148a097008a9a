SELECT
    month_start,
    is_complete_month,
    opening_plan_id,
    paid_cohort_month,
    customer_segments.* EXCLUDE (customer_id),
    paid_tenure_band,
    count_if(is_opening_paid_customer)::BIGINT AS opening_paid_customers,
    count_if(churned_opening_customer)::BIGINT AS churned_paid_customers,
    sum(COLUMNS('_events$'))::BIGINT,
    count_if(is_closing_paid_customer)::BIGINT AS closing_paid_customers,
    avg(churned_opening_customer::INT) FILTER (is_opening_paid_customer) AS paid_churn_rate
FROM customer_monthly_state
JOIN customer_segments USING (customer_id)
GROUP BY ALL
