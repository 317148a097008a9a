WITH RECURSIVE observed AS (
    SELECT customer_id, month_start, ifnull(initial_acquisition_channel, '') AS channel, ifnull(closing_plan_id, 0)
        AS origin
    FROM customer_monthly_state
    JOIN customer_segments USING (customer_id)
    WHERE is_complete_month
), chances AS (
    SELECT
        this.channel,
        this.origin,
        following.origin AS target,
        count(*) / sum(count(*)) OVER (PARTITION BY this.channel, this.origin) AS chance
    FROM observed AS this
    JOIN observed AS following
        ON following.customer_id = this.customer_id AND following.month_start = this.month_start + INTERVAL 1 MONTH
    GROUP BY 1, 2, 3
), projected (channel, origin, months_ahead, expected_customers) AS (
    SELECT channel, origin, 0, count(*) FILTER (month_start = (SELECT max(month_start) FROM observed))::DOUBLE
    FROM observed
    GROUP BY 1, 2
    UNION ALL
    SELECT channel, ifnull(target, origin), months_ahead + 1, sum(expected_customers * ifnull(chance, 1))
    FROM projected
    LEFT JOIN chances USING (channel, origin)
    WHERE months_ahead < 24
    GROUP BY 1, 2, 3
)
SELECT
    nullif(channel, '') AS initial_acquisition_channel,
    origin::SMALLINT AS plan_state,
    months_ahead,
    expected_customers,
    if(origin = 0, 0, expected_customers * (monthly_price - estimated_monthly_variable_cost)) AS expected_margin
FROM projected
LEFT JOIN conform_plans ON plan_id = origin
