-- Every plan delivery, with each column read alone.
SELECT
    TRY_CAST(nullif(as_digits(plan_id), 0) AS SMALLINT) AS plan_id,
    as_text(plan_name) AS plan_name,
    CASE WHEN as_cents(monthly_price) >= 0
        THEN TRY_CAST(as_cents(monthly_price) AS DECIMAL(10, 2)) END AS monthly_price,
    CASE WHEN as_cents(estimated_monthly_variable_cost) >= 0
        THEN TRY_CAST(as_cents(estimated_monthly_variable_cost) AS DECIMAL(10, 2))
    END AS estimated_monthly_variable_cost,
    TRY_CAST(as_digits_point_zero(weekly_recorded_lesson_limit) AS INT) AS weekly_recorded_lesson_limit,
    TRY_CAST(as_digits(private_sessions_per_month) AS INT) AS private_sessions_per_month,
    as_boolean(is_paid_plan) AS is_paid_plan,
    as_date(_generated_for_date) AS generated_for_date,
    _raw_row_id AS selected_raw_row_id,
    source_s3_key,
    source_run_id,
    extracted_at
FROM stg_dim_plan
