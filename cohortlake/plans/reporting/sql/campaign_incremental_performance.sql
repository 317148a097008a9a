SELECT
    campaign_id,
    measurement_window_id,
    is_measurement_window_final_30d,
    is_measurement_window_final_90d,
    spend,
    missing_spend_days,
    treated.mature_conversion_assignments AS treatment_eligible_30d,
    treated.conversions_30d AS treatment_conversions_30d,
    held_out.mature_conversion_assignments AS holdout_eligible_30d,
    held_out.conversions_30d AS holdout_conversions_30d,
    if(is_measurement_window_final_30d, treated.conversion_rate_30d - held_out.conversion_rate_30d, NULL)
        AS incremental_conversion_lift,
    incremental_conversion_lift * treatment_eligible_30d AS estimated_incremental_customers_30d,
    if(estimated_incremental_customers_30d > 0, usable_spend / estimated_incremental_customers_30d, NULL)
        AS incremental_customer_acquisition_cost,
    final_people * (treated.mean_effective_net_revenue_90d - held_out.mean_effective_net_revenue_90d)
        AS estimated_incremental_revenue_90d,
    final_people * (treated.mean_realized_contribution_90d - held_out.mean_realized_contribution_90d)
        AS estimated_incremental_contribution_90d,
    estimated_incremental_revenue_90d / usable_spend AS incremental_roas_90d,
    estimated_incremental_contribution_90d / usable_spend - 1 AS incremental_roi_90d
FROM (
    SELECT
        *,
        if(spend > 0 AND missing_spend_days = 0, spend::DOUBLE, NULL) AS usable_spend,
        if(is_measurement_window_final_90d, treated.mature_value_assignments, NULL) AS final_people
    FROM experiment_windows
)
