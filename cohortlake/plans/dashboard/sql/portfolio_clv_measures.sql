SELECT
    if(segment_level = 'plan', 'total', 'channel') AS level,
    initial_acquisition_channel,
    ifnull(sum(new_paid_weight), 0)::BIGINT AS new_paid_customers,
    ifnull(sum(new_paid_weight) FILTER (is_sample_sufficient), 0)::BIGINT AS estimated_customers,
    weighted_avg(estimate.expected_12m_paid_clv, new_paid_weight) AS expected_12m_paid_clv
FROM (SELECT * FROM expected_12m_paid_clv UNION ALL BY NAME SELECT 'plan' AS segment_level) AS estimate
GROUP BY ALL
