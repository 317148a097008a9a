WITH months AS (
    SELECT
        customer_id,
        paid_cohort_month,
        cutoff,
        unnest(range(paid_cohort_month::TIMESTAMP, cutoff, INTERVAL 1 MONTH)) AS opens_at
    FROM (SELECT *, (SELECT data_through_exclusive FROM reporting_cutoff) AS cutoff FROM customer_paid_cohort)
), pairs AS (
    SELECT
        *,
        started_at <= opens_at AND ended_at > opens_at AS is_opening,
        least(opens_at + INTERVAL 1 MONTH, cutoff) AS closes_at,
        started_at < closes_at AND ended_at >= closes_at AS is_closing,
        CASE WHEN date_trunc('month', ended_at) = opens_at THEN end_reason END AS ending,
        date_trunc('month', started_at) = opens_at
            AND subscription_period_id IN (SELECT subscription_period_id FROM reactivation_events) AS is_return,
        row_number() OVER (PARTITION BY customer_id, opens_at ORDER BY started_at DESC, subscription_period_id) AS place
    FROM months
    JOIN periods_with_plans USING (customer_id)
    WHERE is_paid
)
SELECT
    customer_id,
    opens_at::DATE AS month_start,
    paid_cohort_month,
    arg_min(subscription_period_id, place) FILTER (is_opening) AS opening_subscription_period_id,
    arg_min(plan_id, place) FILTER (is_opening)::SMALLINT AS opening_plan_id,
    arg_min(plan_id, place) FILTER (is_closing)::SMALLINT AS closing_plan_id,
    opening_plan_id IS NOT NULL AS is_opening_paid_customer,
    closing_plan_id IS NOT NULL AS is_closing_paid_customer,
    is_opening_paid_customer AND count(*) FILTER (ending IN ('cancellation', 'move to free')) > 0
        AS churned_opening_customer,
    count(*) FILTER (ending = 'upgrade') AS upgrade_events,
    count(*) FILTER (ending = 'downgrade') AS downgrade_events,
    count(*) FILTER (is_return) AS reactivation_events,
    opens_at + INTERVAL 1 MONTH <= cutoff AS is_complete_month,
    date_diff('month', paid_cohort_month, opens_at)::INT AS paid_tenure_month_number,
    ['0-2 months', '3-5 months', '6-11 months', '6-11 months', '12+ months']
        [least(paid_tenure_month_number // 3, 4) + 1] AS paid_tenure_band
FROM pairs
GROUP BY customer_id, opens_at, paid_cohort_month, cutoff
