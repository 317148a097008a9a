-- Current periods with their plans' terms. An open period ends at infinity.
SELECT
    subscription_period_id,
    customer_id,
    plan_id,
    period_start_timestamp AS started_at,
    coalesce(period_end_timestamp, TIMESTAMP 'infinity') AS ended_at,
    end_reason,
    monthly_price,
    estimated_monthly_variable_cost AS monthly_cost,
    coalesce(is_paid_plan, false) AS is_paid
FROM conform_subscription_periods
LEFT JOIN conform_plans USING (plan_id)
