SELECT
    paid_cohort_month AS month_start,
    coalesce(initial_acquisition_channel, 'Unknown/Unattributed') AS initial_acquisition_channel,
    coalesce(first_campaign_id, -1) AS first_campaign_id,
    initial_paid_plan_id,
    count(*) AS new_paid_customers
FROM customer_paid_cohort
GROUP BY ALL
