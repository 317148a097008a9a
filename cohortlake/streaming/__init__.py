"""Structured Streaming versions of the batch jobs.

Corrections can arrive arbitrarily late, so no stream uses a watermark and late data is never dropped.
Unbounded state is stored in each stream's own tables instead of executor memory.
"""
