WITH anniversaries AS (
    SELECT *, first_paid_at + to_months(month_number) AS checkpoint_timestamp
    FROM (SELECT *, unnest(range(1, 13))::INT AS month_number FROM customer_paid_cohort)
)
SELECT DISTINCT ON (anniversaries.customer_id, month_number)
    anniversaries.customer_id,
    month_number,
    paid_cohort_month,
    initial_paid_plan_id,
    checkpoint_timestamp,
    checkpoint_timestamp <= (SELECT data_through_exclusive FROM reporting_cutoff) AS is_checkpoint_mature,
    plan_id AS active_paid_plan_id,
    plan_id IS NOT NULL AS is_retained_paid,
    (monthly_price - monthly_cost)::DECIMAL(20, 2) AS conditional_standard_contribution_margin
FROM anniversaries
LEFT JOIN (SELECT * FROM periods_with_plans WHERE is_paid) AS paid
    ON paid.customer_id = anniversaries.customer_id
    AND started_at <= checkpoint_timestamp
    AND ended_at > checkpoint_timestamp
ORDER BY anniversaries.customer_id, month_number, started_at DESC, subscription_period_id
