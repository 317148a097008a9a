WITH known_outcomes AS (
    SELECT * FROM campaign_assignment_outcomes WHERE campaign_id <> -1
), pairs (report, measure, reported, detailed) AS (
    SELECT 'monthly_paid_movement', 'opening_paid_customers',
        (SELECT sum(opening_paid_customers) FROM monthly_paid_movement),
        (SELECT count(*) FROM customer_monthly_state WHERE is_opening_paid_customer)
    UNION ALL SELECT 'monthly_paid_movement', 'churned_paid_customers',
        (SELECT sum(churned_paid_customers) FROM monthly_paid_movement),
        (SELECT count(*) FROM customer_monthly_state WHERE churned_opening_customer)
    UNION ALL SELECT 'monthly_paid_movement', 'reactivation_events',
        (SELECT sum(reactivation_events) FROM monthly_paid_movement),
        (SELECT sum(reactivation_events) FROM customer_monthly_state)
    UNION ALL SELECT 'paid_cohort_retention', 'eligible_customers',
        (SELECT sum(eligible_customers) FROM paid_cohort_retention),
        (SELECT count(*) FROM customer_clv_checkpoints WHERE is_checkpoint_mature)
    UNION ALL SELECT 'paid_cohort_retention', 'retained_customers',
        (SELECT sum(retained_customers) FROM paid_cohort_retention),
        (SELECT count(*) FROM customer_clv_checkpoints WHERE is_checkpoint_mature AND is_retained_paid)
    UNION ALL SELECT 'payment_recovery_report', 'failed_billing_episodes',
        (SELECT sum(failed_billing_episodes) FROM payment_recovery_report),
        (SELECT count(*) FROM payment_recovery_episodes)
    UNION ALL SELECT 'payment_recovery_report', 'recovered_episodes',
        (SELECT sum(recovered_episodes) FROM payment_recovery_report),
        (SELECT count(*) FROM payment_recovery_episodes WHERE recovered_within_7_days)
    UNION ALL SELECT 'campaign_experiment_arms', 'assigned_eligible_people',
        (SELECT sum(assigned_eligible_people) FROM campaign_experiment_arms),
        (SELECT count(*) FROM known_outcomes)
    UNION ALL SELECT 'campaign_experiment_arms', 'conversions_30d',
        (SELECT sum(conversions_30d) FROM campaign_experiment_arms),
        (SELECT count(*) FROM known_outcomes WHERE is_conversion_outcome_mature AND converted_within_30_days)
), amounts (report, measure, reported, detailed) AS (
    SELECT report, measure, reported::DECIMAL(38, 2), detailed::DECIMAL(38, 2) FROM pairs
    UNION ALL SELECT 'customer_value_report', 'effective_net_revenue',
        (SELECT sum(effective_net_revenue) FROM customer_value_report),
        (SELECT sum(effective_net_revenue) FROM customer_monthly_contribution)
    UNION ALL SELECT 'customer_value_report', 'realized_contribution',
        (SELECT sum(realized_contribution) FROM customer_value_report),
        (SELECT sum(realized_contribution) FROM customer_monthly_contribution)
    UNION ALL SELECT 'campaign_daily_performance', 'spend',
        (SELECT sum(spend) FROM campaign_daily_performance),
        (SELECT sum(spend) FROM conform_campaign_daily)
    UNION ALL SELECT 'campaign_experiment_arms', 'realized_contribution_90d',
        (SELECT sum(realized_contribution_90d) FROM campaign_experiment_arms),
        (SELECT sum(realized_contribution_90d) FROM known_outcomes)
)
SELECT
    report,
    measure,
    ifnull(reported, 0)::DECIMAL(20, 2) AS report_total,
    ifnull(detailed, 0)::DECIMAL(20, 2) AS detail_total,
    (detail_total - report_total)::DECIMAL(20, 2) AS difference,
    difference = 0 AS is_reconciled
FROM amounts
