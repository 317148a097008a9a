WITH prospects AS (
    SELECT DISTINCT ON (prospect_key) prospect_key, customer_id AS registered_as, signup_timestamp
    FROM conform_customers
    ORDER BY prospect_key, signup_timestamp NULLS LAST, customer_id
), linked AS (
    SELECT drawn.* REPLACE (ifnull(customer_id, registered_as) AS customer_id), signup_timestamp,
        primary_conversion_event
    FROM conform_assignments AS drawn
    JOIN conform_campaigns USING (campaign_id)
    LEFT JOIN prospects USING (prospect_key)
), paid_starts AS (
    SELECT assignment_id, min(started_at) AS next_paid_at
    FROM linked
    JOIN periods_with_plans USING (customer_id)
    WHERE is_paid AND started_at >= assigned_at AND primary_conversion_event = 'first_paid_start'
    GROUP BY ALL
)
SELECT
    assignment_id,
    campaign_id,
    measurement_window_id,
    assignment_arm,
    assigned_at,
    first_exposed_at IS NOT NULL AS was_exposed,
    customer_id,
    if(primary_conversion_event = 'registration', signup_timestamp, next_paid_at) AS conversion_timestamp,
    ifnull(epoch_us(conversion_timestamp) - epoch_us(assigned_at) BETWEEN 0 AND 30 * 86400000000 - 1, false)
        AS converted_within_30_days,
    assigned_at + to_days(30) <= (SELECT data_through_exclusive FROM reporting_cutoff) AS is_conversion_outcome_mature
FROM linked
LEFT JOIN paid_starts USING (assignment_id)
