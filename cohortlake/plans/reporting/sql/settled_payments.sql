-- Succeeded payments with their period's plan, if any, and what they would be at its list price.
SELECT
    payment.customer_id,
    payment_timestamp,
    payment_type,
    amount,
    plan_id,
    monthly_price,
    monthly_price * (1 - 2 * (payment_type = 'refund')::INT) AS list_amount
FROM conform_payments AS payment
LEFT JOIN periods_with_plans USING (subscription_period_id)
WHERE payment_status = 'succeeded'
