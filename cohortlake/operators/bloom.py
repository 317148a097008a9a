"""Bloom filter pruning of rows that can't match a join key, applied before the shuffle.

The build-side keys are stored in a blocked Bloom filter: a table of 64-bit words where each key sets four bits in one
word. It has at most ``NUM_WORDS`` words regardless of the number of keys, so it can always be broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from cohortlake.functions.expressions import aliased_columns
from cohortlake.operators.joins import (
    having_key,
    lookup_join,
    lookup_optional,
    union_by_name,
)
from cohortlake.operators.sizing import will_be_broadcast

NUM_WORDS = 2**20

# With this many keys, the false positive rate is about one in six.
CAPACITY = 16 * NUM_WORDS

# A broadcast row is several times the size of a word, so pack multiple words per row to amortize the overhead.
_WORDS_PER_ROW = 16

_ROW_INDEX = f"(_hash & {NUM_WORDS - 1}) DIV {_WORDS_PER_ROW}"
_WORD_OFFSET = f"int(_hash & {_WORDS_PER_ROW - 1})"
_MASK = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (40, 46, 52, 58)
)


def flag_bloom_matches(
    rows: DataFrame, build_df: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add ``flag_col``, true for every row whose key is in ``build_df`` (null-safe) and for a few false positives."""
    cast_keys = ", ".join(
        f"try_cast({key} AS {rows.schema[key].dataType.simpleString()})" for key in keys
    )
    hash_expr = f"xxhash64({cast_keys}) AS _hash"
    word_exprs = ", ".join(
        f"bit_or(IF(_place = {offset}, _mask, 0))" for offset in range(_WORDS_PER_ROW)
    )
    masks = build_df.selectExpr(hash_expr).select(
        *aliased_columns(_row=_ROW_INDEX, _place=_WORD_OFFSET, _mask=_MASK)
    )
    bloom_filter = masks.groupBy("_row").agg(
        *aliased_columns(_bits=f"array({word_exprs})")
    )
    return (
        rows.selectExpr("*", hash_expr)
        .join(broadcast(bloom_filter), expr(f"_row = {_ROW_INDEX}"), "left")
        .selectExpr(
            "* EXCEPT (_hash, _row, _bits)",
            f"(({_MASK}) & ~_bits[{_WORD_OFFSET}]) <=> 0 AS {flag_col}",
        )
    )


def lookup_rare(rows: DataFrame, table: DataFrame, key: str, row_id: str) -> DataFrame:
    """Run ``lookup_optional`` with a Bloom filter, so few unmatched rows are shuffled. Reads both sides twice."""
    flagged = flag_bloom_matches(rows, table, [key], "_is_likely")
    joined = lookup_optional(flagged.filter("_is_likely"), table, key, row_id)
    return union_by_name([joined, flagged.filter("NOT _is_likely")]).drop("_is_likely")


def bloom_semi_join(rows: DataFrame, build_df: DataFrame, *keys: str) -> DataFrame:
    """Semi join like ``having_key``, but shuffle very few unmatched rows. Reads ``build_df`` twice."""
    if will_be_broadcast(build_df):
        return having_key(rows, build_df, *keys)
    candidates = (
        flag_bloom_matches(rows, build_df, keys, "_is_likely")
        .filter("_is_likely")
        .drop("_is_likely")
    )
    # Catalyst would push a semi join below the Bloom filter, so use a lookup join for the exact check.
    distinct_keys = (
        build_df.select(*keys).distinct().selectExpr("*", "true AS _is_wanted")
    )
    return (
        lookup_join(candidates, distinct_keys, *keys)
        .filter("_is_wanted")
        .drop("_is_wanted")
    )
