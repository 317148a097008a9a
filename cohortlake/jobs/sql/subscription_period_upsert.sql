SELECT
    * EXCLUDE (change_type),
    if(change_type = 'unchanged', TIMESTAMP '2026-11-01', TIMESTAMP '2026-11-02') AS transformed_at,
    change_type
FROM (
    SELECT
        newer.*,
        CASE
            WHEN older.selected_raw_row_id IS NULL THEN 'inserted'
            WHEN to_json(newer) = to_json(older) THEN 'unchanged'
            ELSE 'updated'
        END AS change_type
    FROM conform_subscription_periods AS newer
    LEFT JOIN historical.conform_subscription_periods AS older USING (subscription_period_id)
)
