SELECT
    date_trunc('month', ended_at)::DATE AS month_start,
    end_reason,
    plan_id AS from_plan_id,
    coalesce(next_start = ended_at, false) AS is_continued,
    CASE WHEN next_start = ended_at THEN next_plan END AS to_plan_id,
    count(*) AS transitions,
    count(DISTINCT customer_id) AS customers
FROM (
    SELECT *, lead(started_at) OVER history AS next_start, lead(plan_id) OVER history AS next_plan
    FROM periods_with_plans
    WHERE customer_id IS NOT NULL AND started_at IS NOT NULL
    WINDOW history AS (PARTITION BY customer_id ORDER BY started_at, subscription_period_id)
)
WHERE end_reason IS NOT NULL
GROUP BY ALL
