-- The source columns of each source table.
SELECT source_table, list_prepend('_generated_for_date', string_split(names, ' ')) AS source_columns
FROM (VALUES
    ('dim_plan', 'plan_id plan_name monthly_price estimated_monthly_variable_cost weekly_recorded_lesson_limit '
        || 'private_sessions_per_month is_paid_plan'),
    ('dim_campaign', 'campaign_id campaign_name channel objective primary_conversion_event active_start_date '
        || 'active_end_date default_treatment_share is_evergreen'),
    ('dim_customer', 'customer_id prospect_key email signup_timestamp state experience_level '
        || 'initial_acquisition_channel first_campaign_id source_updated_at'),
    ('fact_subscription_period', 'subscription_period_id customer_id plan_id period_start_timestamp '
        || 'period_end_timestamp end_reason source_updated_at'),
    ('fact_payment', 'payment_id subscription_period_id customer_id payment_timestamp amount payment_type '
        || 'payment_status attempt_number ingested_at'),
    ('fact_campaign_daily', 'metric_date campaign_id impressions clicks spend platform_attributed_conversions '
        || 'ingested_at'),
    ('fact_campaign_assignment', 'assignment_id campaign_id measurement_window_id prospect_key customer_id '
        || 'assignment_arm assigned_at first_exposed_at source_updated_at')
) AS declared (source_table, names)
