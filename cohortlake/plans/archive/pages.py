"""Key parsing, body validation and row extraction for individual archive objects.

Bodies are parsed as VARIANT, which preserves JSON types. A reader with a fixed schema would coerce the
number 3 to the string '3' and a missing field to null, hiding the schema drift that is checked here. The
few bodies that VARIANT can't validate are treated as ambiguous and fall back to the parser in ``reparse``.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce
from pyspark.sql.types import DataType

from cohortlake.catalog import SOURCE_NAMES, SOURCE_TABLES, SourceTable
from cohortlake.functions.expressions import (
    all_not_null,
    column_map,
    prevent_inlining,
    first_matching_name,
    aliased_columns,
    quoted,
)
from cohortlake.functions.readers import ZONED_TIMESTAMP, matches
from cohortlake.operators.sizing import spread
from cohortlake.plans.archive.reparse import (
    ENVELOPE_FIELDS,
    exact_drifts,
    reparse_rows,
    exact_wrapper,
)

LOAD_TYPES = ("historical", "incremental")
MAX_PAGE_NUMBER = 99_999

# The layout of an object key, and the format of the run id in it.
_ROOT_PREFIX_PATTERN = f"raw/(?:{'|'.join(LOAD_TYPES)})/"
_DATE_AND_RUN_PATTERN = (
    "/extract_date=[0-9]{4}-[0-9]{2}-[0-9]{2}/run_id=[0-9]{8}T[0-9]{12}Z/"
)
_RUN_PREFIX_PATTERN = (
    f"{_ROOT_PREFIX_PATTERN}(?:{'|'.join(SOURCE_NAMES)}){_DATE_AND_RUN_PATTERN}"
)
_PAGE_NAME_PATTERN = "page-[0-9]{5}[.]json"
ANY_TABLE_PAGE_PATTERN = (
    f"{_ROOT_PREFIX_PATTERN}[a-z][a-z0-9_]*+{_DATE_AND_RUN_PATTERN}{_PAGE_NAME_PATTERN}"
)
KEY_PARTS = {
    "load_type": "split_part(source_s3_key, '/', 2)",
    "table_name": "split_part(source_s3_key, '/', 3)",
    "extract_date": "substring_index(split_part(source_s3_key, '/', 4), '=', -1)",
    "run_id": "substring_index(split_part(source_s3_key, '/', 5), '=', -1)",
}
_RUN_ID_FORMAT = "yyyyMMdd'T'HHmmssSSSSSS'Z'"

# Parses each data element as a map of field name to value; null for an element that isn't an object.
_RESPONSE_DATA_EXPR = (
    "try_variant_get(document, '$[0].response.data', 'ARRAY<MAP<STRING, VARIANT>>')"
)
_DATA_SIZE = "size(try_variant_get(document, '$[0].response.data', 'ARRAY<STRUCT<any_field: STRING>>'))"

_JSON_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'


def filter_by_load_type(objects_df: DataFrame, load_type: str) -> DataFrame:
    """Filter objects to historical or incremental runs, using a predicate that is pushed down to the scan."""
    if load_type not in LOAD_TYPES:
        raise ValueError(f"The load type must be one of {LOAD_TYPES}.")
    return objects_df.filter(f"startswith(source_s3_key, 'raw/{load_type}/')")


def with_key_parts(objects_df: DataFrame) -> DataFrame:
    """Add columns parsed from the S3 key. ``table_name`` is null outside a run, and ``page_number`` for non-pages."""
    has_run_prefix = f"source_s3_key RLIKE r'^{_RUN_PREFIX_PATTERN}'"
    page_number_expr = (
        "try_cast(left(substring_index(source_s3_key, '-', -1), 5) AS INT)"
    )
    return objects_df.selectExpr(
        "*",
        *(
            f"IF({has_run_prefix}, {part_expr}, NULL) AS {name}"
            for name, part_expr in KEY_PARTS.items()
        ),
        f"IF({matches('source_s3_key', _RUN_PREFIX_PATTERN + _PAGE_NAME_PATTERN)}, {page_number_expr}, NULL) AS page_number",
    )


def _build_valid_page_regex(table: SourceTable) -> str:
    """Build a regex for well-formed bodies whose rows are all valid, with fields in declared or alphabetical order."""

    def member_pattern(name: str, value: str) -> str:
        return rf'\s*+"{name}"\s*+:\s*+(?:{value})\s*+,?+'

    def object_pattern(*members: str) -> str:
        return rf"\s*+\{{{''.join(members)}\}}\s*+"

    scalars_pattern = (
        f"(?:{member_pattern('(?!data)[a-z_]++', f'{_JSON_STRING}|[-+.0-9a-zE]++')})*+"
    )
    value_patterns = {"_raw_row_id": '"[0-9]++"|[0-9]{1,18}+'} | dict.fromkeys(
        table.source_columns, f"null|{_JSON_STRING}"
    )
    row_pattern = "|".join(
        object_pattern(*(member_pattern(name, value_patterns[name]) for name in names))
        for names in (value_patterns, sorted(value_patterns))
    )
    response_pattern = object_pattern(
        scalars_pattern,
        member_pattern("data", rf"\[(?:(?:{row_pattern}),?+)*+\]"),
        scalars_pattern,
    )
    return object_pattern(
        member_pattern("metadata", object_pattern(scalars_pattern)),
        member_pattern("response", response_pattern),
    )


def _parse_objects(objects_df: DataFrame) -> DataFrame:
    """Parse each object, adding its key parts, a ``document`` whose element 0 is the body, ``is_json`` and ``data``.

    Spark's parser stops after the first JSON value and would accept trailing garbage. To detect it, the body is
    parsed as the first element of an array, followed by its own hash as a sentinel. The sentinel is the second
    element only if the body is exactly one JSON value.

    ``data`` holds the rows that need per-value validation, which is slow. As a fast path, it is empty when a single
    regex match on the body shows that all ``data_rows`` rows are valid.
    """
    matches_valid_pattern = _case_by_table(
        lambda table: matches("body", _build_valid_page_regex(table))
    )
    document_expr = "try_parse_json(concat('[', body, ',', xxhash64(body), ']'))"
    return (
        with_key_parts(spread(objects_df, "source_s3_key", from_bytes=2**17))
        .selectExpr(
            "*",
            "xxhash64(body) AS seal",
            f"{prevent_inlining(document_expr)} AS document",
        )
        .selectExpr(
            "*", "try_variant_get(document, '$[1]', 'BIGINT') <=> seal AS is_json"
        )
        .selectExpr(
            "*",
            f"IF(is_json AND page_number IS NOT NULL, IF({matches_valid_pattern}, array(), {_RESPONSE_DATA_EXPR}), NULL) AS data",
            f"IF(is_json AND page_number IS NOT NULL, {_DATA_SIZE}, NULL) AS data_rows",
        )
    )


def _is_object(value: str, path: str = "$") -> str:
    return (
        f"try_variant_get({value}, '{path}', 'STRUCT<any_field: STRING>') IS NOT NULL"
    )


def _json_type(value: str) -> str:
    """Build SQL for a value's JSON type.

    Nested values yield 'NESTED', as Spark infers their schema recursively and deep nesting would overflow its stack.
    """
    is_nested = f"{_is_object(value)} OR try_variant_get({value}, '$[0]') IS NOT NULL"
    return f"IF({is_nested}, 'NESTED', schema_of_variant({value}))"


def _extract_typed_field(path: str, data_type: str) -> str:
    """Build SQL that extracts an envelope field, or null unless its JSON type is exactly ``data_type``."""
    value = f"try_variant_get(document, '$[0].{path}')"
    return (
        f"IF({_json_type(value)} = '{data_type}', CAST({value} AS {data_type}), NULL)"
    )


def _is_string_or_null(value: str) -> str:
    return f"{_json_type(value)} IN ('STRING', 'VOID')"


def _is_row_id(value: str) -> str:
    """Build a predicate that accepts a string of digits or a non-negative integer that fits in 63 bits."""
    is_all_digits = matches(f"CAST({value} AS STRING)", "[0-9]++")
    return f"coalesce({_json_type(value)} IN ('STRING', 'BIGINT') AND {is_all_digits}, false)"


def _case_by_table(build_expr: Callable[[SourceTable], str]) -> str:
    cases = " ".join(
        f"WHEN '{table.name}' THEN {build_expr(table)}" for table in SOURCE_TABLES
    )
    return f"CASE table_name {cases} END"


def _sorted_field_names(table: SourceTable, skipped: tuple[str, ...] = ()) -> str:
    """Build a SQL array of a row's field names, sorted alphabetically to match VARIANT's key order."""
    return f"array({quoted(sorted({'_raw_row_id', *table.source_columns} - set(skipped)))})"


_EXPECTED_FIELDS = _case_by_table(_sorted_field_names)
_REQUIRED_FIELDS = _case_by_table(
    lambda table: _sorted_field_names(table, table.added_later)
)
_IS_VALID_ROW = (
    f"(map_keys(row) = {_EXPECTED_FIELDS} OR map_keys(row) = {_REQUIRED_FIELDS}) "
    f"AND {_is_row_id('row._raw_row_id')} "
    f"AND size(map_filter(row, (name, value) -> name != '_raw_row_id' AND NOT {_is_string_or_null('value')})) = 0"
)
# Integers beyond 63 bits parse as decimals or doubles, just as 2.0 and 1e30 do.
_HAS_AMBIGUOUS_ID = (
    f"exists(data, row -> {_json_type('row._raw_row_id')} RLIKE '^(DECIMAL|DOUBLE)')"
)
_HAS_ALL_FIELDS = (
    all_not_null(
        [
            "stated_table",
            "stated_load_type",
            "extracted_at",
            "response_table",
            "has_more",
            "data_size",
        ]
    )
    + " AND stated_page >= 1 AND since >= 0 AND next_since >= 0 AND row_count >= 0"
)

# Validation failure conditions in priority order. Only the first match is reported.
_FAULT_CONDITIONS = {
    "bad_key": "page_number IS NULL",
    "bad_json": "NOT has_wrapper",
    "bad_field": f"NOT coalesce({_HAS_ALL_FIELDS}, false)",
    "key_mismatch": (
        "stated_table != table_name OR response_table != table_name OR stated_load_type != load_type "
        f'OR stated_page != page_number OR date_format(extracted_at, "{_RUN_ID_FORMAT}") != run_id '
        "OR date_format(extracted_at, 'yyyy-MM-dd') != extract_date"
    ),
    "count_mismatch": "row_count != data_size",
    "bad_cursor": "IF(row_count > 0, next_since <= since, next_since != since)",
    "empty_has_more": "has_more AND row_count = 0",
    "row_drift": "has_drift",
}

# Values derived from the body that the validation rules depend on.
_ENVELOPE_EXPRS = {
    **{
        name: _extract_typed_field(f"{part}.{field}", data_type)
        for name, (part, field, data_type) in ENVELOPE_FIELDS.items()
    },
    "has_wrapper": (
        f"is_json AND {_is_object('document', '$[0].metadata')} AND {_is_object('document', '$[0].response')}"
    ),
    "data_size": "data_rows",
    "has_drift": f"exists(data, row -> NOT coalesce({_IS_VALID_ROW}, false))",
}
_EXTRACTED_AT = f"{ZONED_TIMESTAMP('stated_time')} AS extracted_at"
_LINEAGE = (
    "source_s3_key",
    "run_id AS source_run_id",
    "load_type AS source_load_type",
    "page_number AS source_page_number",
    "since AS source_cursor_start",
    "next_since AS source_cursor_end",
    "extracted_at",
)


def _read(
    objects_df: DataFrame,
    result_expr: str,
    has_drift: str,
    fallback: Callable[[DataType], Column],
) -> DataFrame:
    """Parse the objects and add ``reading``, computed by ``result_expr`` or, for ambiguous pages, by ``fallback``.

    Only ambiguous pages retain their body, in ``doubtful_body``.
    """
    is_ambiguous = f"page_number IS NOT NULL AND (document IS NULL OR {has_drift} AND {_HAS_AMBIGUOUS_ID})"
    parsed_df = (
        _parse_objects(objects_df)
        .selectExpr("*", f"{prevent_inlining(result_expr)} AS reading")
        .withColumns(
            column_map(
                doubtful_body=prevent_inlining(f"IF({is_ambiguous}, body, NULL)")
            )
        )
        .drop("body", "document", "data", "data_rows")
    )
    return parsed_df.withColumn(
        "reading",
        coalesce(
            fallback(parsed_df.schema.toNullable()["reading"].dataType), "reading"
        ),
    )


def _validate_objects(objects_df: DataFrame) -> DataFrame:
    """Add each object's envelope fields and ``fault``, its first validation failure."""
    envelope_expr = (
        "struct("
        + ", ".join(f"{sql} AS {name}" for name, sql in _ENVELOPE_EXPRS.items())
        + ")"
    )
    return (
        _read(objects_df, envelope_expr, "reading.has_drift", exact_wrapper)
        .selectExpr("*", "reading.*")
        .selectExpr("*", _EXTRACTED_AT)
        .selectExpr(
            "*", f"{prevent_inlining(first_matching_name(_FAULT_CONDITIONS))} AS fault"
        )
    )


def inspect_pages(objects_df: DataFrame) -> DataFrame:
    """Return one compact header row per object, with its key parts, envelope fields and first ``fault``, if any.

    Only ambiguous bodies are parsed more than once, and malformed content never raises an error.
    """
    return _validate_objects(objects_df).selectExpr(
        "source_s3_key",
        "load_type",
        "run_id",
        "table_name",
        "page_number",
        "extracted_at",
        "since",
        "next_since",
        "row_count",
        "has_more",
        "doubtful_body IS NOT NULL AS is_reparsed",
        "fault",
    )


def detect_schema_drift(objects_df: DataFrame) -> DataFrame:
    """Count the affected rows per page, column and drift type. Only invalid rows are broken down by field."""

    def label_drift(names_expr: str, drift_type: str) -> str:
        return f"transform({names_expr}, name -> struct(name AS column_name, '{drift_type}' AS drift))"

    has_expected_type = f"IF(name = '_raw_row_id', {_is_row_id('value')}, {_is_string_or_null('value')})"
    wrong_type_fields = (
        f"map_keys(map_filter(fields, (name, value) -> NOT {has_expected_type}))"
    )
    field_drift_exprs = ", ".join(
        [
            label_drift(
                f"array_except({_REQUIRED_FIELDS}, map_keys(fields))", "missing_column"
            ),
            label_drift(
                f"array_except(map_keys(fields), {_EXPECTED_FIELDS})",
                "unexpected_column",
            ),
            label_drift(
                f"array_intersect({wrong_type_fields}, {_EXPECTED_FIELDS})",
                "wrong_type",
            ),
        ]
    )
    row_drift_expr = f"IF(fields IS NULL, {label_drift("array('__row__')", 'not_object')}, concat({field_drift_exprs}))"
    page_drift_expr = f"flatten(transform(filter(data, row -> NOT coalesce({_IS_VALID_ROW}, false)), fields -> {row_drift_expr}))"
    return (
        _read(objects_df, page_drift_expr, "size(reading) > 0", exact_drifts)
        .selectExpr("source_s3_key", "table_name", "inline(reading)")
        .groupBy("source_s3_key", "table_name", "column_name", "drift")
        .agg(*aliased_columns(affected_rows="count(*)"))
    )


def filter_by_table(df: DataFrame, table: SourceTable) -> DataFrame:
    """Filter to rows under the table's S3 key prefixes, using a predicate that is pushed down to the scan."""
    return df.filter(
        " OR ".join(
            f"startswith(source_s3_key, 'raw/{load_type}/{table.name}/')"
            for load_type in LOAD_TYPES
        )
    )


def _explode_variant_rows(
    objects_df: DataFrame, table: SourceTable, is_valid: str
) -> DataFrame:
    columns = ("_raw_row_id", *table.source_columns)
    struct_fields = ", ".join(
        f"{column}: {'VARIANT' if column in table.added_later else 'STRING'}"
        for column in columns
    )
    rows_expr = f"IF({is_valid}, variant_get(document, '$[0].response.data', 'ARRAY<STRUCT<{struct_fields}>>'), NULL)"
    is_backfilled = (
        " OR ".join(f"row.{column} IS NULL" for column in table.added_later) or "false"
    )
    return (
        _parse_objects(objects_df)
        .selectExpr(
            "*",
            *(f"{sql} AS {name}" for name, sql in _ENVELOPE_EXPRS.items()),
            _EXTRACTED_AT,
        )
        .selectExpr("*", f"posexplode({rows_expr}) AS (rows_before, row)")
        .selectExpr(
            "rows_before + 1 AS row_position",
            *(f"CAST(row.{column} AS STRING) AS {column}" for column in columns),
            f"{is_backfilled} AS is_backfilled",
            *_LINEAGE,
        )
    )


def flatten(objects_df: DataFrame, table: SourceTable) -> DataFrame:
    """Flatten one table's valid pages into the staging schema, adding ``row_position`` and ``is_backfilled``.

    Strings are preserved exactly. A row that predates a source column gets null for it and is flagged as backfilled.
    """
    objects_df = filter_by_table(objects_df, table)
    # Ambiguous pages always fail VARIANT validation, so no page is emitted by both paths.
    variant_rows_df = _explode_variant_rows(
        objects_df, table, f"({first_matching_name(_FAULT_CONDITIONS)}) IS NULL"
    )
    ambiguous_df = (
        _parse_objects(objects_df)
        .filter(f"document IS NULL OR {_HAS_AMBIGUOUS_ID}")
        .select("source_s3_key", "body")
    )
    valid_df = (
        _validate_objects(ambiguous_df)
        .filter("fault IS NULL")
        .selectExpr(*_LINEAGE, "doubtful_body AS body")
    )
    return variant_rows_df.unionByName(reparse_rows(valid_df, table))


def flatten_validated(
    objects_df: DataFrame, valid_headers_df: DataFrame, table: SourceTable
) -> DataFrame:
    """Like ``flatten``, but only for pages with a stored header in ``valid_headers_df``, without revalidating them."""
    objects_df = filter_by_table(objects_df, table)
    valid_headers_df = valid_headers_df.filter(f"table_name = '{table.name}'")
    variant_rows_df = _explode_variant_rows(
        objects_df.join(
            valid_headers_df.filter("NOT is_reparsed"), "source_s3_key", "left_semi"
        ),
        table,
        "true",
    )
    reparsed_headers_df = valid_headers_df.filter("is_reparsed")
    if reparsed_headers_df.isEmpty():
        return variant_rows_df
    return variant_rows_df.unionByName(
        reparse_rows(
            objects_df.join(reparsed_headers_df, "source_s3_key").selectExpr(
                *_LINEAGE, "body"
            ),
            table,
        )
    )
