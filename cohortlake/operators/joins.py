"""Skew-resistant join and union helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cohortlake.operators.sizing import will_be_broadcast
from cohortlake.operators.skew import salt_hot_keys, can_aqe_detect_skew


def _null_safe_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str, *conditions: str
) -> DataFrame:
    """Join on null-safe equality.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a shuffle.
    A side that was just grouped by the join key would skip its shuffle, which disables skew join handling.
    Null-safe keys are hashed differently, which forces that side, the smaller one, to shuffle again.
    """
    aliases = {key: f"_other_{key}" for key in keys}
    condition = " AND ".join(
        [*(f"{key} <=> {alias}" for key, alias in aliases.items()), *conditions]
    )
    return rows.join(other.withColumnsRenamed(aliases), expr(condition), how).drop(
        *aliases.values()
    )


def _skew_aware_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str, *conditions: str
) -> DataFrame:
    """Join, salting the hot keys of ``rows`` unless AQE can detect the skew or ``other`` will be broadcast."""
    if not (can_aqe_detect_skew(rows.sparkSession) or will_be_broadcast(other)):
        if salted := salt_hot_keys(rows, other, keys, "_salt"):
            return _null_safe_join(*salted, [*keys, "_salt"], how, *conditions).drop(
                "_salt"
            )
    return _null_safe_join(rows, other, keys, how, *conditions)


def lookup_join(rows: DataFrame, table: DataFrame, *keys: str) -> DataFrame:
    """Left join ``table`` on null-safe keys. ``table`` must have at most one row per key.

    All input rows are preserved. Spark broadcasts ``table`` if it is small enough and shuffles otherwise.
    """
    return _skew_aware_join(rows, table, keys, "left")


def lookup_optional(
    rows: DataFrame, table: DataFrame, key: str, row_id: str
) -> DataFrame:
    """Left join like ``lookup_join``, on a key that is nullable in ``rows`` but never null in ``table``.

    Rows with a null key, often the majority, are partitioned by ``row_id`` to avoid skewing a single partition.
    """
    key_type = rows.schema[key].dataType.simpleString()
    salt_condition = f"IF({key} IS NULL, hash({row_id}), hash({key})) = hash(try_cast(_other_{key} AS {key_type}))"
    return _skew_aware_join(rows, table, [key], "left", salt_condition)


def having_key(rows: DataFrame, other: DataFrame, *keys: str) -> DataFrame:
    """Return the rows whose key exists in ``other``, using a null-safe left semi join."""
    return _skew_aware_join(rows, other.select(*keys).distinct(), keys, "left_semi")


def anti_join(rows: DataFrame, other: DataFrame, *keys: str) -> DataFrame:
    """Return the rows whose key is not in ``other``, using a null-safe left anti join. Assumes no key skew."""
    return _null_safe_join(rows, other.select(*keys), keys, "left_anti")


def filter_new_records(
    incoming: DataFrame, existing: DataFrame, *keys: str
) -> DataFrame:
    """Return the ``incoming`` records whose key is not in ``existing``, which must have unique keys.

    A direct anti join would shuffle all existing keys. Finding the overlap first lets Spark broadcast a
    small incoming batch and scan only the key columns of the large table. Reads ``incoming`` twice.
    """
    return anti_join(incoming, having_key(existing, incoming, *keys), *keys)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
