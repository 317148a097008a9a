-- What each object's key says. Everything is null outside a run, and the page number is null for strays.
SELECT
    source_s3_key,
    nullif(part.load_type, '') AS load_type,
    nullif(part.table_name, '') AS table_name,
    part.extract_date,
    nullif(part.run_id, '') AS run_id,
    TRY_CAST(part.page AS INT) AS page_number
FROM (
    SELECT
        source_s3_key,
        regexp_extract(
            source_s3_key,
            '^raw/(historical|incremental)/'
                || '(dim_plan|dim_campaign|dim_customer|fact_subscription_period|fact_payment|fact_campaign_daily|'
                || 'fact_campaign_assignment)/extract_date=(\d{4}-\d\d-\d\d)/run_id=(\d{8}T\d{12}Z)/'
                || '(?:page-(\d{5})\.json$)?',
            ['load_type', 'table_name', 'extract_date', 'run_id', 'page']
        ) AS part
    FROM raw_pages
)
