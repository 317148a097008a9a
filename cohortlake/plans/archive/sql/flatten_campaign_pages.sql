SELECT
    source_s3_key,
    row_position,
    _raw_row_id,
    texts['_generated_for_date'] AS _generated_for_date,
    texts['campaign_id'] AS campaign_id,
    texts['campaign_name'] AS campaign_name,
    texts['channel'] AS channel,
    texts['objective'] AS objective,
    texts['primary_conversion_event'] AS primary_conversion_event,
    texts['active_start_date'] AS active_start_date,
    texts['active_end_date'] AS active_end_date,
    texts['default_treatment_share'] AS default_treatment_share,
    texts['is_evergreen'] AS is_evergreen,
    NOT map_contains(texts, 'primary_conversion_event') AS is_backfilled,
    source_run_id
FROM archived_rows
WHERE table_name = 'dim_campaign'
