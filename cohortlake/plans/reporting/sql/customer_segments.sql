-- The attributes that reports slice customers by.
SELECT customer_id, initial_acquisition_channel, first_campaign_id, state, experience_level
FROM conform_customers
