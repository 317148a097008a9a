"""Skew-resistant deduplication: select one row per key without shuffling all of a key's rows to one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from cohortlake.functions.expressions import aliased_columns
from cohortlake.operators.joins import lookup_optional

KEY_HASH = "_key_hash"


def with_key_hash(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``KEY_HASH``. Keeping it through ``first_per_key`` lets a join on the hash and keys avoid a reshuffle."""
    return df.selectExpr("*", f"xxhash64({', '.join(keys)}) AS {KEY_HASH}")


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the first row for each key, sorted by the SQL clause ``order_by``.

    Spark runs a filter on the first row number as a partial top-1 before the shuffle, so a hot key shuffles
    only one row per input partition.
    """
    if KEY_HASH in df.columns:
        keys = [KEY_HASH, *keys]
    elif len(keys) > 1 or not isinstance(df.schema[keys[0]].dataType, IntegralType):
        # Lead with a hash: sorts are fast when the eight-byte prefixes differ, and ids tend to share a prefix.
        keys = [f"xxhash64({', '.join(keys)})", *keys]
    row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by}) AS _place"
    return df.selectExpr("*", row_number_expr).filter("_place = 1").drop("_place")


def flag_superseded(
    df: DataFrame, key: str, rank_expr: str, flag_col: str, row_id: str
) -> DataFrame:
    """Keep every row and add ``flag_col``, true if another row with the same key has a greater ``rank_expr``.

    ``df`` is read twice. Rows with a null key are never flagged, and are distributed by ``row_id`` to avoid skew.
    """
    max_rank_df = (
        df.filter(f"{key} IS NOT NULL")
        .groupBy(key)
        .agg(*aliased_columns(_leader=f"max({rank_expr})", _rivals="count(*)"))
    )
    joined_df = lookup_optional(
        df, max_rank_df.filter("_rivals > 1").drop("_rivals"), key, row_id
    )
    return joined_df.selectExpr(
        "*", f"coalesce({rank_expr} < _leader, false) AS {flag_col}"
    ).drop("_leader")
