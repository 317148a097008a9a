WITH entries AS (
    SELECT *, date_trunc('month', payment_timestamp)::DATE AS month_start, coalesce(amount, list_amount) AS effective
    FROM settled_payments
    WHERE plan_id IS NOT NULL
    UNION ALL BY NAME
    SELECT customer_id, month_start, prorated_service_cost AS cost FROM prorated_service_cost
)
SELECT
    customer_id,
    month_start,
    ifnull(sum(amount), 0)::DECIMAL(20, 2) AS reported_net_revenue,
    ifnull(sum(effective) FILTER (payment_type <> 'refund'), 0)::DECIMAL(20, 2) AS effective_charge_revenue,
    ifnull(sum(effective) FILTER (payment_type = 'refund'), 0)::DECIMAL(20, 2) AS effective_refund_amount,
    ifnull(sum(effective), 0)::DECIMAL(20, 2) AS effective_net_revenue,
    ifnull(sum(cost), 0)::DECIMAL(20, 2) AS prorated_service_cost,
    sum(coalesce(effective, -cost, 0))::DECIMAL(20, 2) AS realized_contribution,
    count(plan_id) - count(amount) AS imputed_amount_events,
    count(plan_id) AS succeeded_payment_events
FROM entries
GROUP BY customer_id, month_start
