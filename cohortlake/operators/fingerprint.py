"""A whole-table checksum that is independent of row order and partitioning."""

from typing import NamedTuple

from pyspark.sql import DataFrame

# Decimal sums are slow, so sum each hash in three parts, which won't overflow a long for trillions of rows.
_PART_BITS = 21


class Fingerprint(NamedTuple):
    row_count: int
    digest: str


def _exact_sum(column: str) -> str:
    base = 2**_PART_BITS
    parts = (column, f"shiftright({column}, {_PART_BITS})")
    low, middle = (f"sum({part} & {base - 1})" for part in parts)
    high = f"CAST(sum(shiftright({column}, {2 * _PART_BITS})) AS DECIMAL(20, 0))"
    return f"({high} * {base} + {middle}) * {base} + {low}"


def fingerprint(df: DataFrame) -> Fingerprint:
    """Sum two independent 64-bit hashes over all rows and return the row count with a digest of the sums.

    Spark's hash skips null arguments, so each value is followed by its null flag; otherwise swapping a value with
    an adjacent null would go undetected. Summing also detects duplicate rows, which would cancel out under XOR.
    """
    values = ", ".join(f"`{column}`, `{column}` IS NULL" for column in df.columns)
    hashes = df.selectExpr(
        *(f"xxhash64({seed}, {values}) AS hash_{seed}" for seed in (1, 2))
    )
    sums = ", ".join(map(_exact_sum, hashes.columns))
    digest = f"left(sha2(concat_ws(':', count(*), {sums}), 256), 32)"
    return Fingerprint(
        *hashes.selectExpr("count(*) AS row_count", f"{digest} AS digest").first()
    )
