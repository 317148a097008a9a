"""Builders for small test inputs. All people, addresses and IDs in the tests are synthetic."""

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from cohortlake.catalog import (
    ARCHIVE,
    EXTRACT_RUNS,
    SCHEMAS,
    SOURCE_TABLES,
    SourceTable,
    Tables,
)
from cohortlake.sources.folder import LazyTables

EXTRACTED_AT = datetime(2025, 1, 1, 6, tzinfo=UTC)

_ARROW_TYPES = {
    "STRING": pa.string(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "BOOLEAN": pa.bool_(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}


def to_arrow(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Missing columns are null."""
    fields = [column.split() for column in SCHEMAS[name].split(", ")]
    return pa.Table.from_pylist(
        list(rows),
        pa.schema((column, _ARROW_TYPES[data_type]) for column, data_type in fields),
    )


def make_staged_rows(rows: Iterable[dict], first_id: int = 1) -> list[dict]:
    """Add sequential raw row IDs and default lineage columns to source rows. A row's own values take precedence."""
    lineage = {
        "source_s3_key": "page",
        "source_run_id": "run",
        "source_load_type": "historical",
        "source_page_number": 1,
        "source_cursor_start": 0,
        "source_cursor_end": 1,
        "extracted_at": EXTRACTED_AT,
        "loaded_at": EXTRACTED_AT,
    }
    return [
        {"_raw_row_id": str(row_id)} | lineage | row
        for row_id, row in enumerate(rows, first_id)
    ]


def make_dataframes(
    spark: SparkSession, tables: Mapping[str, Sequence[dict]]
) -> Tables:
    """Return all input tables as DataFrames. Omitted tables are empty."""
    return LazyTables(
        SCHEMAS,
        lambda name: spark.createDataFrame(to_arrow(name, tables.get(name, []))),
    )


def staging(
    spark: SparkSession, deliveries: Mapping[SourceTable, Sequence[dict]]
) -> Tables:
    return make_dataframes(
        spark,
        {
            table.staging_name: make_staged_rows(rows)
            for table, rows in deliveries.items()
        },
    )


def write_folder(path: Path, tables: Mapping[str, Sequence[dict]]) -> str:
    """Write all input tables as Parquet files. Omitted tables are empty."""
    path.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(to_arrow(name, tables.get(name, [])), path / f"{name}.parquet")
    return str(path)


def make_source_row(table: SourceTable, raw_row_id: object, **values: object) -> dict:
    """Build a raw source row with every column present, defaulting to null."""
    return {"_raw_row_id": raw_row_id} | dict.fromkeys(table.source_columns) | values


def run_id(day: int) -> str:
    return f"{EXTRACTED_AT + timedelta(days=day):%Y%m%dT%H%M%S%fZ}"


def page(
    table: SourceTable,
    rows: list,
    day: int = 1,
    page_number: int = 1,
    since: int = 0,
    has_more: bool = False,
    load_type: str = "incremental",
) -> tuple[str, dict]:
    """Return the object key and payload of a valid page. The cursor advances by one per row."""
    extracted_at = EXTRACTED_AT + timedelta(days=day)
    key = f"raw/{load_type}/{table.name}/extract_date={extracted_at:%Y-%m-%d}/run_id={run_id(day)}/page-{page_number:05d}.json"
    metadata = {
        "table_name": table.name,
        "load_type": load_type,
        "page_number": page_number,
        "extracted_at": extracted_at.isoformat(),
    }
    cursors = {"since": since, "next_since": since + len(rows), "has_more": has_more}
    return key, {
        "metadata": metadata,
        "response": {"table_name": table.name, "count": len(rows), "data": rows}
        | cursors,
    }


def make_archived_run(
    day: int,
    pages: Mapping[SourceTable, Sequence[list]],
    cursors: Mapping[SourceTable, int] | None = None,
    load_type: str = "incremental",
) -> dict[str, list[dict]]:
    """Build the archive objects and summary of a valid run. ``pages`` maps each table to its rows, grouped by page."""
    objects, summary = [], []
    for table in SOURCE_TABLES:
        table_pages = pages.get(table, [[]] if load_type == "historical" else [])
        start_cursor = cursor = (cursors or {}).get(table, 0)
        for page_number, rows in enumerate(table_pages, 1):
            key, payload = page(
                table,
                rows,
                day,
                page_number,
                cursor,
                page_number < len(table_pages),
                load_type,
            )
            objects.append({"source_s3_key": key, "body": json.dumps(payload)})
            cursor += len(rows)
        summary.append(
            {
                "run_id": run_id(day),
                "table_name": table.name,
                "load_type": load_type,
                "extracted_at": EXTRACTED_AT + timedelta(days=day),
                "page_count": len(table_pages),
                "starting_cursor": start_cursor,
                "ending_cursor": cursor,
            }
        )
    return {ARCHIVE: objects, EXTRACT_RUNS: summary}


def merge_tables(*datasets: Mapping[str, Sequence[dict]]) -> dict[str, list[dict]]:
    """Concatenate each table's rows across the given datasets."""
    return {
        name: [row for dataset in datasets for row in dataset.get(name, [])]
        for name in SCHEMAS
    }
