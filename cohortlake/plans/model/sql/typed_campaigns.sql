-- Every campaign delivery, with each column read alone and absent conversion events implied.
SELECT
    TRY_CAST(nullif(as_digits(campaign_id), 0) AS INT) AS campaign_id,
    as_text(campaign_name) AS campaign_name,
    CASE WHEN as_label(channel) IN ('email', 'paid search', 'paid social') THEN as_label(channel) END AS channel,
    CASE WHEN as_label(objective) IN ('acquisition', 'free-to-paid conversion')
        THEN as_label(objective) END AS objective,
    CASE
        WHEN as_label(primary_conversion_event) IN ('registration', 'first_paid_start')
            THEN as_label(primary_conversion_event)
        WHEN primary_conversion_event IS NOT NULL THEN NULL
        WHEN as_label(objective) = 'acquisition' THEN 'registration'
        WHEN as_label(objective) = 'free-to-paid conversion' THEN 'first_paid_start'
    END AS primary_conversion_event,
    as_date(active_start_date) AS active_start_date,
    as_date(active_end_date) AS active_end_date,
    CASE WHEN as_decimal(default_treatment_share) BETWEEN 0 AND 1
        THEN TRY_CAST(round(as_decimal(default_treatment_share), 4) AS DECIMAL(5, 4))
    END AS default_treatment_share,
    as_boolean(is_evergreen) AS is_evergreen,
    as_date(_generated_for_date) AS generated_for_date,
    _raw_row_id AS selected_raw_row_id,
    source_s3_key,
    source_run_id,
    extracted_at
FROM stg_dim_campaign
