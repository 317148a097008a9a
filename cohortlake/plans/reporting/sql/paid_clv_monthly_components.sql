SELECT
    clv_segments.* EXCLUDE (customer_id),
    month_number,
    count(*) AS eligible_customers,
    count(active_paid_plan_id) AS retained_customers,
    avg(is_retained_paid::INT) AS survival_probability,
    avg(point.conditional_standard_contribution_margin) AS conditional_standard_contribution_margin,
    avg(ifnull(point.conditional_standard_contribution_margin, 0)) AS expected_monthly_contribution
FROM customer_clv_checkpoints AS point
JOIN clv_segments USING (customer_id)
WHERE is_checkpoint_mature
GROUP BY ALL
