WITH closing AS (
    SELECT customer_monthly_state.*, is_closing_paid_customer AS pays, monthly_price
    FROM customer_monthly_state
    LEFT JOIN conform_plans ON plan_id = closing_plan_id
), changes AS (
    SELECT
        this.*,
        ifnull(previous.pays, false) AS paid,
        ifnull(this.monthly_price, 0) AS price,
        price - ifnull(previous.monthly_price, 0) AS change,
        this.monthly_price - previous.monthly_price AS priced_change,
        this.pays AND paid AND priced_change IS NULL AS is_unpriced
    FROM closing AS this
    LEFT JOIN closing AS previous
        ON previous.customer_id = this.customer_id AND previous.month_start = this.month_start - INTERVAL 1 MONTH
)
SELECT
    month_start,
    is_complete_month,
    sum(price - change)::DECIMAL(20, 2) AS opening_revenue,
    sum(if(month_start = paid_cohort_month, price, 0))::DECIMAL(20, 2) AS new_revenue,
    sum(if(month_start > paid_cohort_month AND NOT paid, price, 0))::DECIMAL(20, 2) AS reactivated_revenue,
    sum(if(pays, 0, change))::DECIMAL(20, 2) AS churned_revenue,
    sum(if(is_unpriced, change, 0))::DECIMAL(20, 2) AS unpriced_revenue,
    sum(greatest(priced_change, 0))::DECIMAL(20, 2) AS expansion_revenue,
    sum(least(priced_change, 0))::DECIMAL(20, 2) AS contraction_revenue,
    sum(price)::DECIMAL(20, 2) AS closing_revenue,
    1 + (churned_revenue + expansion_revenue + contraction_revenue)::DOUBLE
        / nullif(sum(if(is_unpriced, 0, price - change)), 0) AS net_revenue_retention
FROM changes
GROUP BY month_start, is_complete_month
