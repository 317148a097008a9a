-- Every assignment delivery, with each column read alone.
SELECT
    as_text(assignment_id) AS assignment_id,
    TRY_CAST(nullif(as_digits(campaign_id), 0) AS INT) AS campaign_id,
    CASE WHEN regexp_full_match(as_text(measurement_window_id), '[0-9]{4}_Q[1-4]')
        THEN as_text(measurement_window_id) END AS measurement_window_id,
    as_text(prospect_key) AS prospect_key,
    nullif(as_digits_point_zero(customer_id), 0) AS customer_id,
    CASE WHEN as_label(assignment_arm) IN ('treatment', 'holdout') THEN as_label(assignment_arm) END AS assignment_arm,
    as_time(assigned_at) AS assigned_at,
    as_time(first_exposed_at) AS first_exposed_at,
    as_time(source_updated_at) AS source_updated_at,
    as_date(_generated_for_date) AS generated_for_date,
    _raw_row_id AS selected_raw_row_id,
    source_s3_key,
    source_run_id,
    extracted_at
FROM stg_fact_campaign_assignment
