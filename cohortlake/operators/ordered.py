"""Skew-resistant running aggregates and lag/lead lookups over ordered groups.

A plain window sorts each group in one task, which doesn't scale if one customer accounts for a third of a table.
This module splits large groups into blocks of consecutive rows:

1. Rows whose sort key hashes to a multiple of the block size are sampled as block boundaries. A group gets
   boundaries in proportion to its size, regardless of value distribution, and nearly all small groups get none.
2. Each row is assigned to a block by binary search over its group's boundaries.
3. Each block of a split group is aggregated to one row, and a window over these partial aggregates gives
   each block's carry-over from the preceding blocks.
4. A window within each block is combined with the carry-over to produce the final result.

The rows are shuffled once. Only boundaries and partial aggregates are broadcast, and ``MAX_BLOCK_BOUNDARIES``
bounds both. If the whole input is no larger than a few blocks, a plain window is used instead.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from cohortlake.functions.expressions import aliased_columns
from cohortlake.operators.joins import lookup_join
from cohortlake.operators.search import with_count_below
from cohortlake.operators.sizing import estimate_input_bytes, is_plain_scan
from cohortlake.sources.scratch import materialize

BLOCK_ROWS_SETTING = "spark.cohortlake.blockRows"
DEFAULT_BLOCK_ROWS = 25_000
MAX_BLOCK_BOUNDARIES = 2**15 - 1

# Input of up to this many blocks fits easily in one task. The row count is first estimated from the input size.
_SMALL_BLOCK_COUNT = 8
_STORED_BYTES_PER_ROW = 50


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate that can be computed by merging partial results. Null values are ignored.

    The SQL templates aggregate ``value`` over a window frame and over a whole block, and combine the result
    from a row's own block, ``near``, with the carry-over from the preceding blocks, ``far``.
    """

    value: str
    over_rows: str
    over_block: str
    combine: str


def running_sum(value: str) -> RunningAggregate:
    return RunningAggregate(
        value, "sum({})", "sum({value})", "coalesce({near} + {far}, {near}, {far})"
    )


def running_max(value: str) -> RunningAggregate:
    return RunningAggregate(value, "max({})", "max({value})", "greatest({near}, {far})")


def running_min(value: str) -> RunningAggregate:
    return RunningAggregate(value, "min({})", "min({value})", "least({near}, {far})")


def nearest_non_null(value: str) -> RunningAggregate:
    """Build an aggregate for the nearest non-null value, like ``lag`` or ``lead`` ignoring nulls."""
    over_block = "{last_by}({value}, _position) FILTER (WHERE {value} IS NOT NULL)"
    return RunningAggregate(
        value, "last({}, true)", over_block, "coalesce({near}, {far})"
    )


def with_preceding(
    rows: DataFrame, key: str, order: Sequence[str], **folds: RunningAggregate
) -> DataFrame:
    """Add a column for each aggregate in ``folds``, over the preceding rows in the group; null if there are none.

    ``order`` lists expressions that sort ascending with nulls first, and should leave no ties.
    """
    return _Scan(key, order, folds, backwards=False).apply(rows)


def with_following(
    rows: DataFrame, key: str, order: Sequence[str], **folds: RunningAggregate
) -> DataFrame:
    """Like ``with_preceding``, but aggregate over the following rows."""
    return _Scan(key, order, folds, backwards=True).apply(rows)


@dataclass(frozen=True)
class _Scan:
    """An exclusive prefix scan over each group, running forwards or backwards."""

    key: str
    order: Sequence[str]
    folds: Mapping[str, RunningAggregate]
    backwards: bool

    def apply(self, rows: DataFrame) -> DataFrame:
        block_rows = int(
            rows.sparkSession.conf.get(BLOCK_ROWS_SETTING, str(DEFAULT_BLOCK_ROWS))
        )
        if (
            estimate_input_bytes(rows)
            > _SMALL_BLOCK_COUNT * block_rows * _STORED_BYTES_PER_ROW
        ):
            rows = rows if is_plain_scan(rows) else materialize(rows, "ordered")
            if (row_count := rows.count()) > _SMALL_BLOCK_COUNT * block_rows:
                return self._in_blocks(rows, row_count, block_rows)
        return rows.select("*", *aliased_columns(**self._within(self.key)))

    def _in_blocks(self, rows: DataFrame, row_count: int, block_rows: int) -> DataFrame:
        with_blocks_df = self._with_blocks(rows, row_count, block_rows)
        carryover_df = broadcast(self._inherited(with_blocks_df))
        joined_df = lookup_join(
            with_blocks_df.drop("_position", "_is_fenced"),
            carryover_df,
            self.key,
            "_block",
        )
        local_exprs = {
            f"_near_{name}": sql
            for name, sql in self._within(f"{self.key}, _block").items()
        }
        combined_exprs = {
            name: agg.combine.format(near=f"_near_{name}", far=f"_far_{name}")
            for name, agg in self.folds.items()
        }
        return joined_df.select("*", *aliased_columns(**local_exprs)).select(
            *rows.columns, *aliased_columns(**combined_exprs)
        )

    def _earlier_rows(self, partition_by: str, order: Sequence[str]) -> str:
        direction = "DESC NULLS LAST" if self.backwards else "ASC NULLS FIRST"
        order_by = ", ".join(f"{expression} {direction}" for expression in order)
        return f"OVER (PARTITION BY {partition_by} ORDER BY {order_by} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"

    def _within(self, partition_by: str) -> dict[str, str]:
        window = self._earlier_rows(partition_by, self.order)
        return {
            name: f"{agg.over_rows.format(agg.value)} {window}"
            for name, agg in self.folds.items()
        }

    def _with_blocks(
        self, rows: DataFrame, row_count: int, block_rows: int
    ) -> DataFrame:
        """Add the block index ``_block``: the number of boundaries that precede the row in its group."""
        sample_interval = max(block_rows, 2 * row_count // MAX_BLOCK_BOUNDARIES)
        # Allow twice the expected count. Dropping an excess boundary is safe, as it only merges two blocks.
        max_boundaries = min(
            MAX_BLOCK_BOUNDARIES, 2 * (row_count // sample_interval) + 16
        )
        sort_fields = ", ".join(
            f"{expression} AS part_{index}"
            for index, expression in enumerate(self.order)
        )
        with_position_df = rows.selectExpr("*", f"struct({sort_fields}) AS _position")
        boundaries_df = (
            with_position_df.selectExpr(
                self.key, "_position", f"xxhash64({self.key}, _position) AS _draw"
            )
            .filter(f"pmod(_draw, {sample_interval}) = 0")
            .orderBy("_draw", self.key, "_position")
            .limit(max_boundaries)
            .groupBy(self.key)
            .agg(*aliased_columns(_fences="sort_array(collect_list(_position))"))
        )
        with_boundaries_df = lookup_join(
            with_position_df, broadcast(boundaries_df), self.key
        )
        with_blocks_df = with_count_below(
            with_boundaries_df, "_fences", "_position", max_boundaries, "_block"
        )
        return with_blocks_df.selectExpr("*", "_fences IS NOT NULL AS _is_fenced").drop(
            "_fences"
        )

    def _inherited(self, with_blocks_df: DataFrame) -> DataFrame:
        """Return one row per block of a split group, with each aggregate computed over the preceding blocks."""
        last_by = "min_by" if self.backwards else "max_by"
        window = self._earlier_rows(self.key, ["_block"])
        partial_exprs, carryover_exprs = {}, {}
        for name, agg in self.folds.items():
            partial_exprs[f"_all_{name}"] = agg.over_block.format(
                value=f"({agg.value})", last_by=last_by
            )
            carryover_exprs[f"_far_{name}"] = (
                f"{agg.over_rows.format(f'_all_{name}')} {window}"
            )
        partials_df = (
            with_blocks_df.filter("_is_fenced")
            .groupBy(self.key, "_block")
            .agg(*aliased_columns(**partial_exprs))
        )
        return partials_df.select(
            self.key, "_block", *aliased_columns(**carryover_exprs)
        )
