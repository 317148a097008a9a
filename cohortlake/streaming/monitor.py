"""Monitor the volume, lateness and data quality of incoming deliveries."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cohortlake.catalog import ASSIGNMENTS, SourceTable, Tables
from cohortlake.functions.expressions import column_map, aliased_columns
from cohortlake.functions.readers import DATE
from cohortlake.operators.joins import union_by_name
from cohortlake.plans.quality.value_rules import with_value_findings
from cohortlake.sources.scratch import materialize
from cohortlake.sources.store import Draft, TableStore
from cohortlake.streaming.runner import start, read_or_empty

COUNTS_TABLE = "delivery_counts"

_KEY = ("source_table", "generated_for_date")
_SCHEMA = (
    "source_table STRING, generated_for_date DATE, deliveries BIGINT, flagged_deliveries BIGINT, "
    "issue_records BIGINT, first_extracted_at TIMESTAMP, last_extracted_at TIMESTAMP"
)
_TIMESTAMP_AGGREGATES = {
    "first_extracted_at": "min(first_extracted_at)",
    "last_extracted_at": "max(last_extracted_at)",
}
_MERGE_AGGREGATES = {
    name: f"sum({name})"
    for name in ("deliveries", "flagged_deliveries", "issue_records")
} | _TIMESTAMP_AGGREGATES


def count_deliveries(batch: DataFrame, parents: Tables) -> DataFrame:
    """Return a batch's partial counts. Aggregating before the campaign lookup cuts a hot key to one row per date."""
    partial_counts = materialize(
        batch.groupBy(*_KEY, "campaign_id", "issues").agg(
            *aliased_columns(deliveries="count(*)", **_TIMESTAMP_AGGREGATES)
        ),
        "counts",
    )
    is_assignment = f"source_table = '{ASSIGNMENTS.name}'"
    assignments = with_value_findings(
        partial_counts.filter(is_assignment), ASSIGNMENTS, parents
    )
    validated = union_by_name(
        [
            partial_counts.filter(f"NOT {is_assignment}"),
            assignments.withColumns(column_map(issues="size(findings)")),
        ]
    )
    issue_metrics = column_map(
        flagged_deliveries="IF(issues > 0, deliveries, 0)",
        issue_records="issues * deliveries",
    )
    return validated.withColumns(issue_metrics)


def monitor_quality(
    deliveries: Mapping[SourceTable, DataFrame],
    parents: Tables,
    store: TableStore,
    every: str | None = None,
) -> StreamingQuery:
    """Count streamed deliveries per table and business date. ``parents`` must contain the staged campaigns."""

    def select_quality_columns(table: SourceTable, stream: DataFrame) -> DataFrame:
        defer_validation = table is ASSIGNMENTS
        return (
            stream if defer_validation else with_value_findings(stream, table, parents)
        ).selectExpr(
            f"'{table.name}' AS source_table",
            f"{DATE('_generated_for_date')} AS generated_for_date",
            *(
                ("campaign_id", "0 AS issues")
                if defer_validation
                else ("'' AS campaign_id", "size(findings) AS issues")
            ),
            *(f"extracted_at AS {name}" for name in _TIMESTAMP_AGGREGATES),
        )

    def update_counts(draft: Draft, batch: DataFrame) -> None:
        # With one row per table and date, the stored counts are small enough to rewrite.
        partial_counts = [
            count_deliveries(batch, parents),
            *([draft[COUNTS_TABLE]] if COUNTS_TABLE in draft else []),
        ]
        draft.replace(
            COUNTS_TABLE,
            union_by_name(partial_counts)
            .groupBy(*_KEY)
            .agg(*aliased_columns(**_MERGE_AGGREGATES)),
        )

    return start(
        union_by_name(select_quality_columns(*source) for source in deliveries.items()),
        store,
        update_counts,
        every,
    )


def delivery_counts(store: TableStore) -> DataFrame:
    """Return the current delivery counts, one row per source table and business date."""
    return read_or_empty(store, COUNTS_TABLE, _SCHEMA)
