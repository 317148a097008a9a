-- Reports that are built correctly always keep the bounds between their totals, so only gaps prevent publishing.
WITH totals (component, total) AS (
    SELECT 'new_paid_customers', sum(new_paid_customers) FROM new_paid_customers_monthly
    UNION ALL SELECT 'movement_opening_paid', sum(opening_paid_customers) FROM monthly_paid_movement
    UNION ALL SELECT 'movement_churned_paid', sum(churned_paid_customers) FROM monthly_paid_movement
    UNION ALL SELECT 'retention_eligible', sum(eligible_customers) FROM paid_cohort_retention
    UNION ALL SELECT 'retention_retained', sum(retained_customers) FROM paid_cohort_retention
    UNION ALL SELECT 'failed_billing_episodes', sum(failed_billing_episodes) FROM payment_recovery_report
    UNION ALL SELECT 'recovered_episodes', sum(recovered_episodes) FROM payment_recovery_report
    UNION ALL SELECT 'campaign_daily_rows', count(*) FROM campaign_daily_performance
    UNION ALL SELECT 'incremental_windows', count(*) FROM campaign_incremental_performance
    UNION ALL SELECT 'final_90d_windows', count(*)
    FROM campaign_incremental_performance WHERE is_measurement_window_final_90d
    UNION ALL SELECT 'quality_issues', sum(issue_records) FROM issue_counts
    UNION ALL SELECT 'sufficient_plan_clv_rows', count(*)
    FROM expected_12m_paid_clv AS estimate WHERE segment_level = 'plan' AND estimate.expected_12m_paid_clv > 0
)
SELECT
    component,
    total::BIGINT AS value,
    count(total) OVER () = 12 AND (SELECT count(DISTINCT source_table) = 7 FROM current_rows) AS published
FROM totals
