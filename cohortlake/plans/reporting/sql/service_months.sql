-- The part of each period with a plan that lies in each calendar month before the cutoff.
SELECT
    customer_id,
    opens_at::DATE AS month_start,
    greatest(started_at, opens_at) AS served_from,
    least(stops_at, opens_at + INTERVAL 1 MONTH) AS served_until,
    day(last_day(opens_at)) AS month_days,
    (monthly_cost * 100)::HUGEINT AS monthly_cents
FROM (
    SELECT *, unnest(range(date_trunc('month', started_at)::TIMESTAMP, stops_at, INTERVAL 1 MONTH)) AS opens_at
    FROM (
        SELECT *, least(ended_at, (SELECT data_through_exclusive FROM reporting_cutoff)) AS stops_at
        FROM periods_with_plans
        WHERE plan_id IS NOT NULL
            AND started_at < ended_at
            AND started_at < (SELECT data_through_exclusive FROM reporting_cutoff)
    )
)
