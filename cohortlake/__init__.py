"""Subscription and campaign analytics on Spark, from raw JSON pages to dashboard measures."""
