-- Every billing episode, whether or not an attempt in it failed.
WITH numbered AS (
    SELECT
        *,
        count(nullif(payment_type, 'retry')) OVER (
            PARTITION BY subscription_period_id
            ORDER BY payment_timestamp NULLS LAST, attempt_number NULLS LAST, payment_id
        ) AS billing_episode_number
    FROM conform_payments
    WHERE payment_type <> 'refund' AND subscription_period_id IS NOT NULL
), attempts AS (
    SELECT
        *,
        min(if(payment_status = 'failed', payment_timestamp, NULL))
            OVER (PARTITION BY subscription_period_id, billing_episode_number) AS first_failed_at
    FROM numbered
    WHERE billing_episode_number > 0
)
SELECT
    subscription_period_id,
    billing_episode_number,
    min(customer_id) AS customer_id,
    any_value(nullif(payment_type, 'retry')) AS starting_payment_type,
    any_value(payment_timestamp) FILTER (payment_type <> 'retry') AS episode_started_at,
    first_failed_at,
    min(payment_timestamp) FILTER (payment_status = 'succeeded' AND payment_timestamp >= first_failed_at)
        AS recovered_at,
    count(nullif(payment_status, 'succeeded')) AS failed_attempt_count,
    count(nullif(payment_status, 'failed')) AS successes
FROM attempts
GROUP BY subscription_period_id, billing_episode_number, first_failed_at
