"""Binary search over array columns, compatible with whole-stage codegen."""

from pyspark.sql import DataFrame

from cohortlake.functions.expressions import column_map


def with_count_below(
    df: DataFrame, array_col: str, value: str, max_length: int, output_col: str
) -> DataFrame:
    """Add ``output_col``: the number of elements in a sorted array that are less than ``value``; 0 for a null array.

    The search is unrolled for arrays of up to ``max_length`` elements, one projection per step. Unlike a
    higher-order function, this stays within whole-stage codegen, where a broadcast array isn't copied per row.
    """
    df = df.selectExpr("*", f"0 AS {output_col}")
    for power in reversed(range(max_length.bit_length())):
        probe = f"{output_col} + {2**power}"
        df = df.withColumns(
            column_map(
                **{
                    output_col: f"IF(get({array_col}, {probe} - 1) < {value}, {probe}, {output_col})"
                }
            )
        )
    return df
