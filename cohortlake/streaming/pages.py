"""Ingest archive objects into staging as they arrive, without waiting for their extract runs to finish."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cohortlake.catalog import SOURCE_TABLES, SourceTable
from cohortlake.concurrency import map_concurrently
from cohortlake.functions.amounts import total
from cohortlake.functions.calendar import timestamp_literal
from cohortlake.functions.expressions import aliased_columns
from cohortlake.jobs.staging import append_deliveries
from cohortlake.operators.joins import filter_new_records, union_by_name
from cohortlake.plans.archive.loading import first_deliveries
from cohortlake.plans.archive.pages import inspect_pages
from cohortlake.sources.scratch import materialize
from cohortlake.sources.store import Draft, TableStore
from cohortlake.streaming.runner import start, read_or_empty

# One header row per processed object. An object was applied if its fault is null, and rejected otherwise.
INGESTED_OBJECTS_TABLE = "ingested_objects"


def _ingest_batch(draft: Draft, objects: DataFrame) -> None:
    loaded_at = datetime.now(UTC)

    def append_to_staging(table: SourceTable) -> None:
        append_deliveries(
            draft, table, first_deliveries(objects, valid_headers, table, loaded_at)
        )

    objects.persist()
    try:
        headers = inspect_pages(objects).dropDuplicates(["source_s3_key"])
        if INGESTED_OBJECTS_TABLE in draft:
            headers = filter_new_records(
                materialize(headers, "headers"),
                draft[INGESTED_OBJECTS_TABLE],
                "source_s3_key",
            )
        new_headers = draft.append(
            INGESTED_OBJECTS_TABLE,
            headers.selectExpr("*", f"{timestamp_literal(loaded_at)} AS loaded_at"),
        )
        valid_headers = new_headers.filter("fault IS NULL")
        affected_tables = {
            row.table_name
            for row in valid_headers.select("table_name").distinct().collect()
        }
        map_concurrently(
            draft.spark,
            (table for table in SOURCE_TABLES if table.name in affected_tables),
            append_to_staging,
        )
    finally:
        objects.unpersist()


def ingest_pages(
    objects: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Ingest each valid page in a stream of archive objects exactly once, and record why the rest were rejected."""
    return start(objects, store, _ingest_batch, every)


def ingest_summary(store: TableStore) -> DataFrame:
    """Summarize applied pages, rejected objects, row counts and the maximum cursor per table (null if unknown)."""
    ingested = read_or_empty(
        store,
        INGESTED_OBJECTS_TABLE,
        "table_name STRING, fault STRING, row_count BIGINT, next_since BIGINT",
    )
    snapshot = store.latest()
    staging_dfs = [
        snapshot[table.staging_name].selectExpr(f"'{table.name}' AS table_name")
        for table in SOURCE_TABLES
        if table.staging_name in snapshot
    ]
    return (
        union_by_name(
            [ingested.selectExpr("*", "fault IS NULL AS is_applied"), *staging_dfs]
        )
        .groupBy("table_name")
        .agg(
            *aliased_columns(
                applied_pages="count_if(is_applied)",
                rejected_objects="count(fault)",
                source_rows=total("IF(is_applied, row_count, 0)"),
                staging_rows="count_if(is_applied IS NULL)",
                greatest_cursor="max(IF(is_applied, next_since, NULL))",
            )
        )
    )
