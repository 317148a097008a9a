WITH selected AS (
    SELECT
        unnest(if(is_whole, ['all', 'spend_complete'], ['all'])) AS selection,
        campaign_id,
        if(is_measurement_window_final_30d, quarter, NULL) AS early,
        if(is_measurement_window_final_90d, quarter, NULL) AS late
    FROM (SELECT *, spend IS NOT NULL AND missing_spend_days = 0 AS is_whole FROM experiment_windows) AS quarter
    UNION ALL BY NAME SELECT unnest(['all', 'spend_complete']) AS selection
), pooled AS (
    SELECT
        selection,
        if(grouping(campaign_id) = 1, 'total', 'campaign') AS level,
        campaign_id,
        count(early) AS final_30d_windows,
        count(late) AS final_90d_windows,
        nullif(sum(early.treated.mature_conversion_assignments), 0) AS treated_people,
        sum(early.treated.conversions_30d) / treated_people
            - sum(early.held_out.conversions_30d) / nullif(sum(early.held_out.mature_conversion_assignments), 0)
                AS lift,
        nullif(sum(late.treated.mature_value_assignments), 0) / nullif(sum(late.held_out.mature_value_assignments), 0)
            AS scale,
        sum(late.treated.effective_net_revenue_90d) - scale * sum(late.held_out.effective_net_revenue_90d) AS revenue,
        sum(late.treated.realized_contribution_90d) - scale * sum(late.held_out.realized_contribution_90d)
            AS contribution,
        if(bool_and(early.is_whole), sum(early.spend)::DOUBLE, NULL) AS early_spend,
        if(bool_and(late.is_whole), nullif(sum(late.spend), 0)::DOUBLE, NULL) AS late_spend
    FROM selected
    GROUP BY selection, ROLLUP (campaign_id)
)
SELECT
    selection,
    level,
    campaign_id,
    final_30d_windows,
    final_90d_windows,
    lift AS incremental_conversion_lift,
    lift * treated_people AS estimated_incremental_customers,
    if(lift > 0, early_spend / estimated_incremental_customers, NULL) AS incremental_cac,
    revenue / late_spend AS incremental_roas_90d,
    contribution / late_spend - 1 AS incremental_roi_90d
FROM pooled
WHERE level = 'total' OR campaign_id IS NOT NULL
