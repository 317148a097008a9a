SELECT
    metric,
    date_trunc('month', day)::DATE AS month_start,
    ifnull(sum(earlier.value), 0)::DECIMAL(20, 2) AS value_before,
    ifnull(sum(later.value), 0)::DECIMAL(20, 2) AS value_after,
    (value_after - value_before)::DECIMAL(20, 2) AS difference,
    count(*) FILTER (ifnull(earlier.value, 0) <> ifnull(later.value, 0)) AS restated_rows
FROM historical.report_figures AS earlier
FULL JOIN report_figures AS later USING (metric, day, row_key)
WHERE last_day(day) <= (SELECT data_through_date FROM historical.reporting_cutoff)
GROUP BY 1, 2
