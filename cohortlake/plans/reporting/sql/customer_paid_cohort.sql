SELECT DISTINCT ON (customer_id)
    customer_id,
    subscription_period_id AS first_paid_subscription_period_id,
    plan_id AS initial_paid_plan_id,
    started_at AS first_paid_at,
    date_trunc('month', started_at)::DATE AS paid_cohort_month,
    signup_timestamp,
    initial_acquisition_channel,
    first_campaign_id,
    state,
    experience_level
FROM periods_with_plans
JOIN conform_customers USING (customer_id)
WHERE is_paid
ORDER BY customer_id, started_at NULLS LAST, subscription_period_id
