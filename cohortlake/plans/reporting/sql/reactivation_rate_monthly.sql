WITH later_months AS (
    SELECT
        *,
        unnest(generate_series(
            date_trunc('month', started_at) + INTERVAL 1 MONTH,
            (SELECT data_through_date::TIMESTAMP FROM reporting_cutoff),
            INTERVAL 1 MONTH
        ))::DATE AS month_start
    FROM periods_with_plans
    WHERE customer_id IS NOT NULL
), last_periods AS (
    SELECT DISTINCT ON (customer_id, month_start) *
    FROM later_months
    ORDER BY customer_id, month_start, started_at DESC, subscription_period_id DESC
), comebacks AS (
    SELECT customer_id, date_trunc('month', reactivated_at)::DATE AS month_start, count(*) AS events
    FROM reactivation_events
    GROUP BY ALL
), monthly AS (
    SELECT month_start, count(*) AS eligible_customers, count(events) AS returned_customers
    FROM last_periods
    LEFT JOIN comebacks USING (customer_id, month_start)
    WHERE end_reason = 'cancellation' AND ended_at <= month_start
    GROUP BY ALL
)
SELECT
    month_start,
    month_start + INTERVAL 1 MONTH <= (SELECT data_through_exclusive FROM reporting_cutoff) AS is_complete_month,
    eligible_customers,
    coalesce(events, 0)::BIGINT AS reactivations,
    returned_customers,
    reactivations / eligible_customers AS reactivation_rate
FROM monthly
LEFT JOIN (SELECT month_start, sum(events) AS events FROM comebacks GROUP BY ALL) USING (month_start)
