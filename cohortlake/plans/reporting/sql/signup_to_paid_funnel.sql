WITH months AS (
    SELECT
        customers.signup_timestamp,
        customers.initial_acquisition_channel,
        first_paid_at,
        data_through_exclusive,
        unnest(range(date_diff('month', customers.signup_timestamp, data_through_exclusive) + 1))::INT AS month_number
    FROM conform_customers AS customers
    LEFT JOIN customer_paid_cohort USING (customer_id)
    CROSS JOIN reporting_cutoff
)
SELECT
    date_trunc('month', signup_timestamp)::DATE AS signup_month,
    initial_acquisition_channel,
    month_number,
    count(*) AS eligible_customers,
    count(*) FILTER (first_paid_at <= signup_timestamp + to_months(month_number)) AS converted_customers,
    converted_customers / eligible_customers AS paid_conversion_rate
FROM months
WHERE signup_timestamp + to_months(month_number) <= data_through_exclusive
GROUP BY 1, 2, 3
