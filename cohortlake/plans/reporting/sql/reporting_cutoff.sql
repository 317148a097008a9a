SELECT min(latest) AS data_through_date, (min(latest) + 1)::TIMESTAMP AS data_through_exclusive
FROM (
    SELECT max(generated_for_date) AS latest FROM conform_customers
    UNION ALL SELECT max(generated_for_date) FROM conform_subscription_periods
    UNION ALL SELECT max(generated_for_date) FROM conform_payments
    UNION ALL SELECT max(generated_for_date) FROM conform_campaign_daily
    UNION ALL SELECT max(generated_for_date) FROM conform_assignments
)
