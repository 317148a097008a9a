WITH RECURSIVE links AS (
    SELECT one.customer_id AS origin, other.customer_id AS target
    FROM conform_customers AS one JOIN conform_customers AS other USING (prospect_key)
    UNION
    SELECT one.customer_id, other.customer_id
    FROM conform_customers AS one JOIN conform_customers AS other USING (email)
), reachable (customer_id, member) AS (
    SELECT customer_id, customer_id FROM conform_customers
    UNION
    SELECT customer_id, target FROM reachable JOIN links ON origin = member
)
SELECT
    reachable.customer_id,
    min(member) AS cluster_id,
    count(*) AS cluster_size,
    first(member ORDER BY signup_timestamp NULLS LAST, member) AS first_customer_id,
    first_customer_id <> reachable.customer_id AS is_repeat_registration
FROM reachable
JOIN conform_customers AS account ON account.customer_id = member
GROUP BY reachable.customer_id
