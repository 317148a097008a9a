SELECT
    plan_id,
    payment_type,
    count(*) AS succeeded_events,
    count(*) - count(amount) AS missing_amount_events,
    count(*) FILTER (amount = list_amount) AS at_list_events,
    count(*) FILTER (amount <> list_amount) AS off_list_events,
    count(amount) FILTER (list_amount IS NULL) AS unpriced_events,
    ifnull(sum(amount), 0)::DECIMAL(20, 2) AS reported_amount,
    ifnull(sum(list_amount) FILTER (amount IS NULL), 0)::DECIMAL(20, 2) AS imputed_amount
FROM settled_payments
GROUP BY ALL
