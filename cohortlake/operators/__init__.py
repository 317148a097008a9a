"""Generic, skew-resistant DataFrame operations with no subscription-specific logic."""
