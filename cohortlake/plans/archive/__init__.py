"""The page archive: paginating tables, validating pages and runs, and deciding what to load."""
