SELECT
    printf(
        'raw/historical/%s/extract_date=2026-11-02/run_id=20261102T060000000000Z/page-%05d.json',
        table_name,
        page_number
    ) AS source_s3_key,
    table_name,
    page_number,
    ifnull(lag(max(cursor)) OVER pages, 0) AS since,
    ifnull(max(cursor), 0) AS next_since,
    count(cursor) AS row_count,
    lead(page_number) OVER pages IS NOT NULL AS has_more
FROM (
    SELECT
        source_table AS table_name,
        _raw_row_id::BIGINT AS cursor,
        ((row_number() OVER (PARTITION BY source_table ORDER BY _raw_row_id::BIGINT) + 999) // 1000)::INT AS page_number
    FROM source_table_columns
    LEFT JOIN staged_ids ON table_name = source_table
)
GROUP BY table_name, page_number
WINDOW pages AS (PARTITION BY table_name ORDER BY page_number)
