"""Scalar expression builders. Each takes and returns Spark SQL strings, so all benefit from Spark's codegen."""
