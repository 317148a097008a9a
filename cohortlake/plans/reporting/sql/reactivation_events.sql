WITH history AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY started_at NULLS LAST, subscription_period_id)
        AS place
    FROM periods_with_plans
)
SELECT
    later.subscription_period_id,
    later.customer_id,
    later.plan_id,
    later.started_at AS reactivated_at,
    earlier.subscription_period_id AS previous_subscription_period_id,
    earlier.ended_at AS cancelled_at,
    (epoch_us(later.started_at) - epoch_us(earlier.ended_at)) / 86400e6 AS gap_days
FROM history AS later
JOIN history AS earlier ON earlier.customer_id = later.customer_id AND earlier.place = later.place - 1
WHERE later.is_paid AND earlier.end_reason = 'cancellation' AND earlier.ended_at < later.started_at
