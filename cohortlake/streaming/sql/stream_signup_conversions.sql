SELECT DISTINCT
    assignment_id,
    customer.customer_id,
    assigned_at,
    signup_timestamp,
    (epoch_us(signup_timestamp) - epoch_us(assigned_at)) / 3600e6 AS hours_to_signup
FROM typed_assignments
JOIN typed_customers AS customer USING (prospect_key)
WHERE assignment_id IS NOT NULL
    AND customer.customer_id IS NOT NULL
    AND signup_timestamp >= assigned_at
    AND signup_timestamp < assigned_at + to_days(30)
