SELECT
    paid_cohort_month,
    month_number,
    initial_paid_plan_id,
    customer_segments.* EXCLUDE (customer_id),
    count(*) AS eligible_customers,
    count(active_paid_plan_id) AS retained_customers,
    avg(is_retained_paid::INT) AS paid_retention_rate
FROM customer_clv_checkpoints
JOIN customer_segments USING (customer_id)
WHERE is_checkpoint_mature
GROUP BY ALL
