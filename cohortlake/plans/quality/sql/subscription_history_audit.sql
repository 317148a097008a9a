WITH history AS (
    SELECT
        subscription_period_id AS id,
        customer_id,
        period_start_timestamp AS started_at,
        ifnull(period_end_timestamp, TIMESTAMP 'infinity') AS ended_at,
        end_reason
    FROM conform_subscription_periods
    WHERE customer_id IS NOT NULL AND period_start_timestamp IS NOT NULL
), findings (subscription_period_id, finding) AS (
    SELECT id, 'ends_before_start' FROM history WHERE ended_at < started_at
    UNION ALL
    SELECT id, 'overlap'
    FROM history AS this
    SEMI JOIN history AS other
        ON other.customer_id = this.customer_id
        AND (other.started_at, other.id) < (this.started_at, this.id)
        AND other.ended_at > this.started_at
    WHERE ended_at > started_at
    UNION ALL
    SELECT id, 'no_successor'
    FROM history AS this
    ANTI JOIN history AS other
        ON other.customer_id = this.customer_id AND other.started_at = this.ended_at AND other.id <> this.id
    WHERE end_reason IN ('upgrade', 'downgrade', 'move to free')
)
SELECT subscription_period_id, finding, customer_id, period_start_timestamp, period_end_timestamp
FROM findings
JOIN conform_subscription_periods USING (subscription_period_id)
