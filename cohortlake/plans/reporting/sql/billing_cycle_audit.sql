WITH anniversaries AS (
    SELECT *, unnest(range(0, date_diff('month', started_at, data_through_exclusive) + 1))::INT AS months
    FROM periods_with_plans
    CROSS JOIN reporting_cutoff
    WHERE is_paid
), finished AS (
    SELECT *, started_at + to_months(months) AS begins, started_at + to_months(months + 1) AS ends
    FROM anniversaries
    WHERE begins < ended_at AND ends <= data_through_exclusive
), billed AS (
    SELECT
        begins,
        plan_id,
        monthly_price,
        count(payment_id) AS attempts,
        count(*) FILTER (payment_status = 'succeeded') AS successes,
        sum(amount) FILTER (payment_status = 'succeeded') AS collected
    FROM finished
    LEFT JOIN conform_payments AS payments
        ON payments.subscription_period_id = finished.subscription_period_id
        AND payment_type <> 'refund' AND payment_timestamp >= begins AND payment_timestamp < ends
    GROUP BY finished.subscription_period_id, begins, plan_id, monthly_price
)
SELECT
    date_trunc('month', begins)::DATE AS month_start,
    plan_id,
    CASE WHEN attempts = 0 THEN 'unbilled' WHEN successes = 0 THEN 'unpaid' WHEN successes = 1 THEN 'paid'
        ELSE 'charged_repeatedly' END AS billing_status,
    count(*) AS cycles,
    (count(*) * max(monthly_price))::DECIMAL(20, 2) AS list_amount,
    ifnull(sum(collected), 0)::DECIMAL(20, 2) AS collected_amount
FROM billed
GROUP BY 1, 2, 3
