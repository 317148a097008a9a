SELECT
    ['month', 'year', NULL, 'total'][grouping(calendar_year, month_start) + 1] AS level,
    calendar_year,
    month_start,
    ifnull(sum(new_paid_customers), 0)::BIGINT AS new_paid_customers,
    ifnull(sum(COLUMNS(['effective_net_revenue', 'prorated_service_cost', 'realized_contribution'])), 0)::DECIMAL(20, 2)
FROM (
    SELECT *, year(month_start)::INT AS calendar_year
    FROM (SELECT * FROM new_paid_customers_monthly UNION ALL BY NAME SELECT * FROM customer_value_report)
)
GROUP BY ROLLUP (calendar_year, month_start)
