SELECT
    ['cohort_tenure', 'cohort', 'tenure', 'total'][grouping(paid_cohort_month, month_number) + 1] AS level,
    paid_cohort_month,
    month_number,
    ifnull(sum(COLUMNS('_customers$')), 0)::BIGINT,
    count(DISTINCT month_number) AS tenure_months,
    if(tenure_months = 1, sum(retained_customers) / sum(eligible_customers), NULL) AS paid_retention_rate
FROM paid_cohort_retention
GROUP BY CUBE (paid_cohort_month, month_number)
