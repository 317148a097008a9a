-- The values whose percentiles approx_customer_value_quantiles estimates.
SELECT initial_acquisition_channel, has_paid, list(lifetime ORDER BY lifetime) AS lifetimes
FROM (
    SELECT
        initial_acquisition_channel,
        customer_id IN (SELECT customer_id FROM customer_paid_cohort) AS has_paid,
        sum(realized_contribution) AS lifetime
    FROM customer_value_report
    GROUP BY customer_id, initial_acquisition_channel
)
GROUP BY ALL
