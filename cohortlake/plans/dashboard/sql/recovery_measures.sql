SELECT
    ['year_plan', 'year', 'plan', 'total'][grouping(calendar_year, plan_id) + 1] AS level,
    calendar_year,
    plan_id,
    ifnull(sum(COLUMNS('_(episodes|attempts)$')), 0)::BIGINT,
    sum(recovered_episodes) / sum(failed_billing_episodes) AS payment_recovery_rate
FROM (SELECT *, year(failure_month)::INT AS calendar_year FROM payment_recovery_report)
GROUP BY CUBE (calendar_year, plan_id)
