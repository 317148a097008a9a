SELECT
    customer_id,
    month_start,
    signup_timestamp,
    customer_segments.* EXCLUDE (customer_id),
    customer_monthly_contribution.* EXCLUDE (customer_id, month_start)
FROM customer_monthly_contribution
JOIN customer_segments USING (customer_id)
JOIN conform_customers USING (customer_id)
