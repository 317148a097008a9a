SELECT source_s3_key, fault IS NULL AS is_valid, fault
FROM (
    SELECT
        source_s3_key,
        CASE
            WHEN page_number IS NULL THEN 'bad_key'
            WHEN json_type(document, ['$.metadata', '$.response']) IS DISTINCT FROM ['OBJECT', 'OBJECT'] THEN 'bad_json'
            WHEN json_type(document -> 'metadata', ['$.table_name', '$.load_type', '$.extracted_at', '$.page_number'])
                    IS DISTINCT FROM ['VARCHAR', 'VARCHAR', 'VARCHAR', 'UBIGINT']
                OR json_type(document -> 'response', ['$.table_name', '$.has_more', '$.data'])
                    IS DISTINCT FROM ['VARCHAR', 'BOOLEAN', 'ARRAY']
                OR json_type(document -> 'response', ['$.since', '$.next_since', '$.count'])
                    IS DISTINCT FROM ['UBIGINT', 'UBIGINT', 'UBIGINT']
                OR stated_page = 0
                OR extracted_at IS NULL
                OR NOT regexp_matches(as_text(stated_time), '(Z|[+-]..:..)$')
                THEN 'bad_field'
            WHEN (document ->> '$.metadata.table_name') <> table_name
                OR (document ->> '$.response.table_name') <> table_name
                OR (document ->> '$.metadata.load_type') <> load_type
                OR stated_page <> page_number
                OR strftime(extracted_at, '%Y-%m-%d %Y%m%dT%H%M%S%fZ') <> extract_date || ' ' || run_id
                THEN 'key_mismatch'
            WHEN row_count <> json_array_length(document, '$.response.data') THEN 'count_mismatch'
            WHEN sign(next_since - since) <> sign(row_count) THEN 'bad_cursor'
            WHEN has_more AND row_count = 0 THEN 'empty_has_more'
            WHEN source_s3_key IN (SELECT source_s3_key FROM page_schema_drift) THEN 'row_drift'
        END AS fault
    FROM (SELECT *, TRY_CAST(document ->> '$.metadata.page_number' AS BIGINT) AS stated_page FROM object_documents)
)
