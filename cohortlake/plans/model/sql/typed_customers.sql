-- Every customer delivery, with each column read alone.
SELECT
    nullif(as_digits(customer_id), 0) AS customer_id,
    as_text(prospect_key) AS prospect_key,
    CASE WHEN regexp_full_match(as_text(email), '[^@[:space:]]+@[^@[:space:]]+[.][^@[:space:]]+')
        THEN as_label(email) END AS email,
    as_time(signup_timestamp) AS signup_timestamp,
    CASE WHEN regexp_full_match(as_text(state), '[A-Za-z]{2}') THEN upper(as_text(state)) END AS state,
    CASE WHEN as_label(experience_level) IN ('beginner', 'intermediate', 'advanced')
        THEN as_label(experience_level) END AS experience_level,
    CASE WHEN as_label(initial_acquisition_channel) IN ('organic', 'paid search', 'paid social')
        THEN as_label(initial_acquisition_channel) END AS initial_acquisition_channel,
    TRY_CAST(nullif(as_digits_point_zero(first_campaign_id), 0) AS INT) AS first_campaign_id,
    as_time(source_updated_at) AS source_updated_at,
    as_date(_generated_for_date) AS generated_for_date,
    _raw_row_id AS selected_raw_row_id,
    source_s3_key,
    source_run_id,
    extracted_at
FROM stg_dim_customer
