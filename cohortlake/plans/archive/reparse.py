"""An exact fallback parser for the few pages that Spark's VARIANT parser can't validate.

The VARIANT parser rejects well-formed JSON beyond its limits on size, string length and depth, and it can't
distinguish an integer of more than 63 bits from a decimal. Python's parser handles such bodies on the executors.
This module only extracts their contents; the page validation rules stay in ``pages``.
"""

import json
import sys
from collections.abc import Callable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from cohortlake.catalog import SOURCE_TABLES, SourceTable

# Pickle this module by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maps each envelope column to its parent JSON object, field name and data type.
ENVELOPE_FIELDS = {
    "stated_table": ("metadata", "table_name", "STRING"),
    "stated_load_type": ("metadata", "load_type", "STRING"),
    "stated_page": ("metadata", "page_number", "BIGINT"),
    "stated_time": ("metadata", "extracted_at", "STRING"),
    "response_table": ("response", "table_name", "STRING"),
    "since": ("response", "since", "BIGINT"),
    "next_since": ("response", "next_since", "BIGINT"),
    "row_count": ("response", "count", "BIGINT"),
    "has_more": ("response", "has_more", "BOOLEAN"),
}

_EXPECTED_FIELDS = {
    table.name: {"_raw_row_id", *table.source_columns} for table in SOURCE_TABLES
}
_REQUIRED_FIELDS = {
    table.name: _EXPECTED_FIELDS[table.name] - set(table.added_later)
    for table in SOURCE_TABLES
}


class _JsonInteger(str):
    """A JSON integer of arbitrary length, stored as its source text."""


def _parse_integer(text: str) -> _JsonInteger:
    return _JsonInteger("0" if text == "-0" else text)


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} isn't JSON.")


def _parse_body(body: bytes) -> dict[str, dict]:
    """Return the body's top-level fields that are objects, or an empty dict if it isn't one well-formed JSON object."""
    try:
        document = json.loads(
            body.decode(errors="replace"),
            parse_int=_parse_integer,
            parse_constant=_reject_constant,
        )
    except (ValueError, RecursionError):
        return {}
    return (
        {name: part for name, part in document.items() if type(part) is dict}
        if type(document) is dict
        else {}
    )


def _get_data_rows(parts: dict[str, dict]) -> list | None:
    data = parts.get("response", {}).get("data")
    return data if type(data) is list else None


def _encode_text(value: str | None) -> bytes | None:
    """Encode a string as UTF-8, replacing unpaired surrogates with a question mark to match Spark."""
    return None if value is None else value.encode(errors="replace")


def _to_typed_value(value: object, data_type: str) -> object:
    if data_type == "BIGINT":
        return (
            int(value)
            if type(value) is _JsonInteger
            and len(value) < 21
            and abs(int(value)) < 2**63
            else None
        )
    if data_type == "BOOLEAN":
        return value if type(value) is bool else None
    return _encode_text(value) if type(value) is str else None


def _has_expected_type(name: str, value: object) -> bool:
    if name == "_raw_row_id":
        return isinstance(value, str) and value.isascii() and value.isdigit()
    return value is None or type(value) is str


def _iter_schema_drift(table_name: str, parts: dict[str, dict]) -> Iterator[tuple]:
    for row in _get_data_rows(parts) or []:
        if type(row) is not dict:
            yield "__row__", "not_object"
            continue
        yield from (
            (name, "missing_column")
            for name in _REQUIRED_FIELDS[table_name] - row.keys()
        )
        for name, value in row.items():
            if name not in _EXPECTED_FIELDS[table_name]:
                yield _encode_text(name), "unexpected_column"
            elif not _has_expected_type(name, value):
                yield name, "wrong_type"


def _extract_envelope(table_name: str, parts: dict[str, dict]) -> tuple:
    fields = (
        _to_typed_value(parts.get(part, {}).get(name), data_type)
        for part, name, data_type in ENVELOPE_FIELDS.values()
    )
    data_size = None if _get_data_rows(parts) is None else len(_get_data_rows(parts))
    return (
        *fields,
        "metadata" in parts and "response" in parts,
        data_size,
        any(_iter_schema_drift(table_name, parts)),
    )


def _reparse_ambiguous_body(
    extract: Callable[[str, dict], object], data_type: DataType
) -> Column:
    arrow_type = to_arrow_type(data_type)

    def reparse(table_names: pa.Array, bodies: pa.Array) -> pa.Array:
        pages = zip(table_names.to_pylist(), bodies)
        results = [
            extract(name, _parse_body(body.as_py())) if body.is_valid else None
            for name, body in pages
        ]
        return pa.array(results, arrow_type)

    return arrow_udf(reparse, data_type).asNondeterministic()(
        "table_name", col("doubtful_body").cast("binary")
    )


def exact_wrapper(data_type: DataType) -> Column:
    """Extract ``ENVELOPE_FIELDS``, ``has_wrapper``, ``data_size`` and ``has_drift`` from a non-null ``doubtful_body``."""
    return _reparse_ambiguous_body(_extract_envelope, data_type)


def exact_drifts(data_type: DataType) -> Column:
    """List the column name and drift type of every schema violation in the rows of a non-null ``doubtful_body``."""
    return _reparse_ambiguous_body(
        lambda table_name, parts: list(_iter_schema_drift(table_name, parts)), data_type
    )


def reparse_rows(pages_df: DataFrame, table: SourceTable) -> DataFrame:
    """Explode each valid ``body`` into rows.

    Each row has ``row_position``, its fields as strings, ``is_backfilled`` and the page's other columns.
    """
    columns = ("_raw_row_id", *table.source_columns)
    added_later = set(table.added_later)
    row_schema = StructType.fromDDL(
        f"row_position INT, {' STRING, '.join(columns)} STRING, is_backfilled BOOLEAN"
    )
    output_schema = StructType([*row_schema, *pages_df.drop("body").schema])
    arrow_type = pa.struct(to_arrow_schema(output_schema))

    def iter_rows(body: bytes, lineage: dict) -> Iterator[tuple]:
        for position, row in enumerate(_get_data_rows(_parse_body(body)), 1):
            values = (_encode_text(row.get(name)) for name in columns)
            yield position, *values, not added_later <= row.keys(), *lineage.values()

    def explode_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for body, lineage in zip(
                batch["body"], batch.drop_columns("body").to_pylist()
            ):
                for rows in batched(iter_rows(body.as_py(), lineage), 10_000):
                    yield pa.RecordBatch.from_struct_array(pa.array(rows, arrow_type))

    return pages_df.withColumn("body", col("body").cast("binary")).mapInArrow(
        explode_pages, output_schema
    )
