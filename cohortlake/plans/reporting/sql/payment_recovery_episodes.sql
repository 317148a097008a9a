SELECT
    concat(subscription_period_id, ':', billing_episode_number) AS payment_episode_id,
    subscription_period_id,
    billing_episode_number,
    billing_episodes.customer_id,
    plan_id,
    starting_payment_type,
    episode_started_at,
    first_failed_at,
    recovered_at,
    failed_attempt_count,
    (epoch_us(recovered_at) - epoch_us(first_failed_at)) / 3600e6 AS recovery_hours,
    ifnull(recovery_hours <= 168, false) AS recovered_within_7_days
FROM billing_episodes
JOIN periods_with_plans USING (subscription_period_id)
WHERE first_failed_at IS NOT NULL
