WITH watched AS (
    SELECT
        *,
        assigned_at + to_days(90) AS watched_until,
        assigned_at + to_days(90) <= (SELECT data_through_exclusive FROM reporting_cutoff) AS is_mature
    FROM assignment_conversions
), earned AS (
    SELECT
        assignment_id,
        sum(coalesce(amount, list_amount, monthly_price)) AS revenue,
        count(*) - count(amount) AS imputed
    FROM watched
    JOIN settled_payments USING (customer_id)
    WHERE plan_id IS NOT NULL AND payment_timestamp >= assigned_at AND payment_timestamp < watched_until
    GROUP BY ALL
), spent AS (
    -- 377580 days is a multiple of every month's length, which keeps the sum a whole number.
    SELECT
        assignment_id,
        (
            sum(
                monthly_cents * (377580 // month_days)
                * (epoch_us(least(served_until, watched_until)) - epoch_us(greatest(served_from, assigned_at)))
            ) + 377580 * 43200000000
        ) // (377580 * 86400000000) * 0.01 AS cost
    FROM watched
    JOIN service_months USING (customer_id)
    WHERE served_from < watched_until AND served_until > assigned_at
    GROUP BY ALL
)
SELECT
    assignment_id,
    campaign_id,
    measurement_window_id,
    assignment_arm,
    assigned_at,
    customer_id,
    was_exposed,
    converted_within_30_days,
    is_conversion_outcome_mature,
    is_mature AS is_value_outcome_mature,
    if(is_mature, ifnull(revenue, 0), NULL)::DECIMAL(20, 2) AS effective_net_revenue_90d,
    if(is_mature, ifnull(cost, 0), NULL)::DECIMAL(20, 2) AS prorated_service_cost_90d,
    (effective_net_revenue_90d - prorated_service_cost_90d)::DECIMAL(20, 2) AS realized_contribution_90d,
    if(is_mature, ifnull(imputed, 0), NULL) AS imputed_amount_events_90d
FROM watched
LEFT JOIN earned USING (assignment_id)
LEFT JOIN spent USING (assignment_id)
