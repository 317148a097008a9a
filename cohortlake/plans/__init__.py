"""Business logic, implemented as DataFrame transformations.

Each subpackage has a ``queries`` module whose functions take ``(spark, data_dir)`` and compute one result
from a folder of Parquet tables, and a ``sql`` folder with the equivalent queries in plain SQL.
"""
