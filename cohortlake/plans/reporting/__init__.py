"""Intermediate datasets and reports on customers, billing and campaigns. Reports retain additive measures."""
