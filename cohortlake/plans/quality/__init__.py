"""Data quality checks: the issue ledger, staging profiles and model audits."""
