"""Estimated and inferred results: sketches, confidence intervals, identity resolution and predictions."""
