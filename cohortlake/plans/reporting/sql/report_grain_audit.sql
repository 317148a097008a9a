WITH grains (dataset, layer, copies) AS (
    SELECT 'reporting_cutoff', 'helper', list(n) FROM (SELECT count(*) AS n FROM reporting_cutoff)
    UNION ALL SELECT 'customer_paid_cohort', 'helper', list(n)
    FROM (SELECT count(*) AS n FROM customer_paid_cohort GROUP BY customer_id)
    UNION ALL SELECT 'customer_monthly_state', 'helper', list(n)
    FROM (SELECT count(*) AS n FROM customer_monthly_state GROUP BY customer_id, month_start)
    UNION ALL SELECT 'customer_monthly_contribution', 'helper', list(n)
    FROM (SELECT count(*) AS n FROM customer_monthly_contribution GROUP BY customer_id, month_start)
    UNION ALL SELECT 'customer_clv_checkpoints', 'helper', list(n)
    FROM (SELECT count(*) AS n FROM customer_clv_checkpoints GROUP BY customer_id, month_number)
    UNION ALL SELECT 'payment_recovery_episodes', 'helper', list(n)
    FROM (SELECT count(*) AS n FROM payment_recovery_episodes GROUP BY payment_episode_id)
    UNION ALL SELECT 'campaign_assignment_outcomes', 'helper', list(n)
    FROM (SELECT count(*) AS n FROM campaign_assignment_outcomes GROUP BY assignment_id)
    UNION ALL SELECT 'new_paid_customers_monthly', 'report', list(n)
    FROM (
        SELECT count(*) AS n FROM new_paid_customers_monthly
        GROUP BY month_start, initial_acquisition_channel, first_campaign_id, initial_paid_plan_id
    )
    UNION ALL SELECT 'monthly_paid_movement', 'report', list(n)
    FROM (
        SELECT count(*) AS n FROM monthly_paid_movement
        GROUP BY month_start, opening_plan_id, paid_cohort_month,
            initial_acquisition_channel, first_campaign_id, state, experience_level
    )
    UNION ALL SELECT 'paid_cohort_retention', 'report', list(n)
    FROM (
        SELECT count(*) AS n FROM paid_cohort_retention
        GROUP BY paid_cohort_month, month_number, initial_paid_plan_id,
            initial_acquisition_channel, first_campaign_id, state, experience_level
    )
    UNION ALL SELECT 'payment_recovery_report', 'report', list(n)
    FROM (
        SELECT count(*) AS n FROM payment_recovery_report
        GROUP BY failure_month, plan_id, starting_payment_type,
            initial_acquisition_channel, first_campaign_id, state, experience_level
    )
    UNION ALL SELECT 'customer_value_report', 'report', list(n)
    FROM (SELECT count(*) AS n FROM customer_value_report GROUP BY customer_id, month_start)
    UNION ALL SELECT 'paid_clv_monthly_components', 'report', list(n)
    FROM (
        SELECT count(*) AS n FROM paid_clv_monthly_components
        GROUP BY segment_level, initial_paid_plan_id, initial_acquisition_channel, month_number
    )
    UNION ALL SELECT 'expected_12m_paid_clv', 'report', list(n)
    FROM (
        SELECT count(*) AS n FROM expected_12m_paid_clv
        GROUP BY segment_level, initial_paid_plan_id, initial_acquisition_channel
    )
    UNION ALL SELECT 'campaign_daily_performance', 'report', list(n)
    FROM (SELECT count(*) AS n FROM campaign_daily_performance GROUP BY metric_date, campaign_id)
    UNION ALL SELECT 'campaign_experiment_arms', 'report', list(n)
    FROM (SELECT count(*) AS n FROM campaign_experiment_arms GROUP BY campaign_id, measurement_window_id,
        assignment_arm)
    UNION ALL SELECT 'campaign_incremental_performance', 'report', list(n)
    FROM (SELECT count(*) AS n FROM campaign_incremental_performance GROUP BY campaign_id, measurement_window_id)
    UNION ALL SELECT 'data_quality_report', 'report', list(n)
    FROM (SELECT count(*) AS n FROM issue_counts GROUP BY source_table, issue_code, is_selected_delivery)
)
SELECT
    dataset,
    layer,
    ifnull(list_sum(copies), 0)::BIGINT AS row_count,
    ifnull(len(copies), 0) AS distinct_grains,
    ifnull(len([n FOR n IN copies IF n > 1]), 0) AS repeated_grains
FROM grains
