-- The two segments that each paying customer belongs to.
SELECT customer_id, 'plan_and_channel' AS segment_level, initial_paid_plan_id, initial_acquisition_channel
FROM customer_paid_cohort
UNION ALL
SELECT customer_id, 'plan', initial_paid_plan_id, NULL
FROM customer_paid_cohort
