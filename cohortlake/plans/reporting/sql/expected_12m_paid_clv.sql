SELECT
    sizes.*,
    count(*) AS observed_tenure_months,
    min(eligible_customers) AS minimum_monthly_eligible_customers,
    if(count_if(eligible_customers >= 30) = 12, sum(expected_monthly_contribution), NULL) AS expected_12m_paid_clv,
    count_if(eligible_customers >= 30) = 12 AS is_sample_sufficient
FROM (SELECT * EXCLUDE (customer_id), count(*) AS new_paid_weight FROM clv_segments GROUP BY ALL) AS sizes
JOIN paid_clv_monthly_components AS part USING (segment_level, initial_paid_plan_id)
WHERE ifnull(part.initial_acquisition_channel, '') = ifnull(sizes.initial_acquisition_channel, '')
GROUP BY ALL
