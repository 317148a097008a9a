-- Each object with its body as JSON, if it is well formed, and the wrapper's figures.
SELECT
    object_keys.*,
    TRY_CAST(body AS JSON) AS document,
    document ->> '$.metadata.extracted_at' AS stated_time,
    as_time(stated_time) AS extracted_at,
    TRY_CAST(document ->> '$.response.since' AS BIGINT) AS since,
    TRY_CAST(document ->> '$.response.next_since' AS BIGINT) AS next_since,
    TRY_CAST(document ->> '$.response.count' AS BIGINT) AS row_count,
    (document ->> '$.response.has_more') = 'true' AS has_more
FROM raw_pages
JOIN object_keys USING (source_s3_key)
