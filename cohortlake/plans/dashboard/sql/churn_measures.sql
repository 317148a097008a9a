WITH grouped AS (
    SELECT
        level,
        if(level LIKE 'year%', year(month_start), NULL)::INT AS calendar_year,
        if(level LIKE '%plan', opening_plan_id, NULL) AS plan_id,
        month_start,
        opening_paid_customers AS opening,
        churned_paid_customers AS churned,
        max(month_start) OVER (PARTITION BY level, calendar_year, plan_id) AS latest
    FROM (SELECT *, unnest(['total', 'year', 'plan', 'year_plan']) AS level FROM monthly_paid_movement)
    UNION ALL BY NAME SELECT 'total' AS level
)
SELECT
    level,
    calendar_year,
    plan_id AS opening_plan_id,
    ifnull(sum(opening), 0)::BIGINT AS opening_paid_customers,
    ifnull(sum(churned), 0)::BIGINT AS churned_paid_customers,
    sum(churned) / nullif(sum(opening), 0) AS paid_churn_rate,
    max(latest) AS snapshot_month,
    sum(opening) FILTER (month_start = latest)::BIGINT AS opening_paid_snapshot
FROM grouped
GROUP BY ALL
