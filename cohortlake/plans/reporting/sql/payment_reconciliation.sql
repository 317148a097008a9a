WITH attempts AS (
    SELECT
        payment_id,
        subscription_period_id || ':' || count(nullif(payment_type, 'retry')) OVER (
            PARTITION BY subscription_period_id
            ORDER BY payment_timestamp NULLS LAST, attempt_number NULLS LAST, payment_id
        ) AS episode
    FROM conform_payments
    WHERE payment_type <> 'refund'
), judged AS (
    SELECT
        delivery.payment_timestamp,
        delivery.amount,
        path,
        CASE
            WHEN delivery.payment_id IS NULL THEN 'keyless'
            WHEN kept.payment_id IS NULL THEN 'superseded'
            WHEN path = 'revenue' THEN CASE
                WHEN kept.payment_status IS DISTINCT FROM 'succeeded' THEN 'not_succeeded'
                WHEN kept.subscription_period_id IS NULL THEN 'no_period'
                WHEN periods.plan_id IS NULL THEN 'no_plan'
                WHEN kept.customer_id IS NULL THEN 'no_customer'
                ELSE 'reported'
            END
            WHEN ifnull(kept.payment_type, 'refund') = 'refund' THEN 'not_a_charge'
            WHEN kept.subscription_period_id IS NULL THEN 'no_period'
            WHEN episode = kept.subscription_period_id || ':0' THEN 'orphan_retry'
            WHEN episode IN (SELECT payment_episode_id FROM payment_recovery_episodes) THEN 'failed_episode'
            ELSE 'other_episode'
        END AS disposition
    FROM typed_payments AS delivery
    LEFT JOIN conform_payments AS kept USING (selected_raw_row_id)
    LEFT JOIN periods_with_plans AS periods ON periods.subscription_period_id = kept.subscription_period_id
    LEFT JOIN attempts ON attempts.payment_id = kept.payment_id
    CROSS JOIN (VALUES ('revenue'), ('recovery')) AS paths(path)
)
SELECT
    path,
    disposition,
    date_trunc('month', payment_timestamp)::DATE AS month_start,
    count(*) AS deliveries,
    count(*) - count(judged.amount) AS missing_amounts,
    ifnull(sum(judged.amount), 0)::DECIMAL(20, 2) AS amount
FROM judged
GROUP BY 1, 2, 3
