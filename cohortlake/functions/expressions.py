"""Helpers for using SQL expression strings with the DataFrame API.

Scalar logic is written as SQL strings so that each expression reaches the JVM in a single call. With
``Column`` operators, this library's wide projections take longer to build than to execute on a day's
data.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr


def aliased_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to aliased columns for ``select`` and ``agg``."""
    return [expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def column_map(**expressions: str) -> dict[str, Column]:
    """Convert SQL expressions to a name-to-column mapping for ``withColumns``."""
    return {name: expr(sql) for name, sql in expressions.items()}


def prevent_inlining(expression: str) -> str:
    """Wrap an expensive expression so that Catalyst won't inline it into downstream filters."""
    return f"explode_outer(array({expression}))"


def quoted(labels: Iterable[str]) -> str:
    """Format labels as comma-separated SQL string literals, without escaping."""
    return ", ".join(f"'{label}'" for label in labels)


def all_not_null(columns: Iterable[str]) -> str:
    """Build a predicate that is true when all the columns are non-null."""
    return "(" + " AND ".join(f"{column} IS NOT NULL" for column in columns) + ")"


def first_matching_name(conditions: Mapping[str, str]) -> str:
    """Build a CASE expression that returns the name of the first true condition, or null if none match."""
    return (
        "CASE "
        + " ".join(f"WHEN {sql} THEN '{name}'" for name, sql in conditions.items())
        + " END"
    )


def array_where(pairs: Iterable[tuple[str, str]]) -> str:
    """Build an array from (condition, value) pairs, keeping the values whose condition is true."""
    return (
        "concat("
        + ", ".join(
            f"IF({condition}, array({value}), array())" for condition, value in pairs
        )
        + ")"
    )


def all_matching_names(conditions: Mapping[str, str]) -> str:
    """Build an array of the names of all true conditions."""
    return array_where((sql, f"'{name}'") for name, sql in conditions.items())
