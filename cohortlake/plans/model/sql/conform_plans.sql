SELECT * EXCLUDE (extracted_at)
FROM typed_plans
WHERE plan_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY plan_id
    ORDER BY generated_for_date DESC NULLS LAST, extracted_at DESC, selected_raw_row_id::HUGEINT DESC
) = 1
