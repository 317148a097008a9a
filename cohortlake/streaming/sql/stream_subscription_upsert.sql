SELECT * FROM conform_subscription_periods
