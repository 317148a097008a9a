SELECT
    date_trunc('month', first_failed_at)::DATE AS failure_month,
    plan_id,
    starting_payment_type,
    customer_segments.* EXCLUDE (customer_id),
    count(*) AS failed_billing_episodes,
    count_if(recovered_within_7_days)::BIGINT AS recovered_episodes,
    sum(failed_attempt_count)::BIGINT AS failed_payment_attempts,
    avg(if(recovered_within_7_days, recovery_hours, NULL)) AS average_recovery_hours,
    avg(recovered_within_7_days::INT) AS payment_recovery_rate
FROM payment_recovery_episodes
JOIN customer_segments USING (customer_id)
GROUP BY ALL
