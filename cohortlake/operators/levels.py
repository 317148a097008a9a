"""Aggregation by a single grouping, or by several named grouping sets in one pass."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from cohortlake.functions.expressions import first_matching_name, aliased_columns
from cohortlake.operators.joins import union_by_name

# Column names to group by, or a mapping from level name to the columns of its grouping set.
Grouping = Sequence[str] | Mapping[str, Sequence[str]]


def grouping_columns(by: Grouping) -> list[str]:
    """Return the key columns of the aggregated result."""
    if isinstance(by, Mapping):
        return [
            "level",
            *dict.fromkeys(column for columns in by.values() for column in columns),
        ]
    return list(by)


def aggregate(
    df: DataFrame, by: Grouping, also_by: Sequence[str] = (), **aggregates: str
) -> DataFrame:
    """Compute the aggregates grouped by ``by``, adding the ``also_by`` columns to every grouping set.

    With named levels, the ``level`` column distinguishes a null value from a column outside the grouping set.
    A level with no columns (a grand total) produces a row even for empty input. That row comes from an all-null
    placeholder, so the aggregates must ignore nulls: count a column rather than ``*``.
    """
    if not isinstance(by, Mapping):
        return df.groupBy(*by, *also_by).agg(*aliased_columns(**aggregates))

    _, *dimensions = grouping_columns(by)
    level_expr = first_matching_name(
        {
            name: " AND ".join(
                f"grouping({column}) = {int(column not in columns)}"
                for column in dimensions
            )
            or "true"
            for name, columns in by.items()
        }
    )
    output_filter = " OR ".join(
        [
            "_has_rows",
            *(f"level = '{name}'" for name, columns in by.items() if not columns),
        ]
    )
    placeholder_df = df.sparkSession.sql("SELECT false AS _is_row")
    return (
        union_by_name([df.selectExpr("*", "true AS _is_row"), placeholder_df])
        .groupingSets(
            [[*columns, *also_by] for columns in by.values()], *dimensions, *also_by
        )
        .agg(
            *aliased_columns(
                level=level_expr, _has_rows="bool_or(_is_row)", **aggregates
            )
        )
        .filter(output_filter)
        .select("level", *dimensions, *also_by, *aggregates)
    )
