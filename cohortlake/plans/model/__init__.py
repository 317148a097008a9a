"""The typed star schema: one current row per business key."""
