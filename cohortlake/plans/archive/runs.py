"""Run-level validation: page completeness, page validity and cursor continuity."""

from pyspark.sql import DataFrame

from cohortlake.catalog import SOURCE_NAMES
from cohortlake.functions.amounts import total
from cohortlake.functions.expressions import aliased_columns, quoted
from cohortlake.operators.joins import union_by_name
from cohortlake.plans.archive.pages import with_key_parts

RUN_KEY = ("load_type", "run_id")
RUN_TABLE_KEY = (*RUN_KEY, "table_name")


def _build_run_listing(objects: DataFrame, extract_runs: DataFrame) -> DataFrame:
    """Reconcile archived object keys with ``extract_runs`` for each run and table present in either."""
    keys = with_key_parts(objects.select("source_s3_key")).filter(
        "table_name IS NOT NULL"
    )
    return (
        union_by_name([keys, extract_runs])
        .groupBy(*RUN_TABLE_KEY)
        .agg(
            *aliased_columns(
                starting_cursor="max(starting_cursor)",
                ending_cursor="max(ending_cursor)",
                expected_pages="CAST(max(page_count) AS BIGINT)",
                found_pages="count(page_number)",
                stray_objects="count(source_s3_key) - count(page_number)",
                is_contiguous=(
                    "count(DISTINCT page_number) = count(page_number) "
                    "AND coalesce(min(page_number) = 1 AND max(page_number) = count(page_number), true)"
                ),
            )
        )
        .selectExpr(
            "*",
            "found_pages <=> expected_pages AND is_contiguous AND stray_objects = 0 "
            "AND (found_pages > 0 OR load_type != 'historical') AS is_complete",
        )
    )


def inventory(objects: DataFrame, extract_runs: DataFrame) -> DataFrame:
    """Compare found and expected page counts per run and table. Only object keys are read."""
    return _build_run_listing(objects, extract_runs).drop(
        "starting_cursor", "ending_cursor"
    )


def _build_cursor_chains(
    objects: DataFrame, headers: DataFrame, extract_runs: DataFrame
) -> DataFrame:
    """Return the run listing with cursor continuity metrics for each table's valid pages."""
    # Valid pages have unique five-digit numbers within a run and table, which bounds the window partition size.
    page_window = f"OVER (PARTITION BY {', '.join(RUN_TABLE_KEY)} ORDER BY page_number)"
    count_aggs = {
        "valid_pages": "count(*)",
        "empty_pages": "count_if(row_count = 0)",
        "cursor_breaks": "count_if(since != previous_cursor)",
        "has_more_errors": "count_if(has_more = (next_page IS NULL))",
        "source_rows": "sum(row_count)",
    }
    cursor_aggs = {
        "first_cursor": "min_by(since, page_number)",
        "last_cursor": "max_by(next_since, page_number)",
    }
    cursor_stats = (
        headers.filter("fault IS NULL")
        .selectExpr(
            "*",
            f"lag(next_since) {page_window} AS previous_cursor",
            f"lead(page_number) {page_window} AS next_page",
        )
        .groupBy(*RUN_TABLE_KEY)
        .agg(*aliased_columns(**count_aggs, **cursor_aggs))
    )
    cursors_match = "first_cursor = starting_cursor AND last_cursor = ending_cursor"
    return (
        _build_run_listing(objects, extract_runs)
        .join(cursor_stats, list(RUN_TABLE_KEY), "left")
        .fillna(0, list(count_aggs))
        .selectExpr(
            "*",
            f"coalesce(IF(valid_pages = 0, starting_cursor = ending_cursor, {cursors_match}), false) AS bounds_match",
            "bounds_match AND cursor_breaks = 0 AND has_more_errors = 0 "
            "AND (empty_pages = 0 OR load_type != 'incremental') AS is_continuous",
        )
    )


def check_cursors(
    objects: DataFrame, headers: DataFrame, extract_runs: DataFrame
) -> DataFrame:
    """Check per run and table that valid pages are continuous between the expected start and end cursors.

    ``headers`` is the output of ``inspect_pages`` on ``objects``. Only the keys of ``objects`` are read here.
    """
    return _build_cursor_chains(objects, headers, extract_runs).select(
        *RUN_TABLE_KEY,
        "valid_pages",
        "empty_pages",
        "cursor_breaks",
        "has_more_errors",
        "first_cursor",
        "last_cursor",
        "bounds_match",
        "is_continuous",
    )


def check_run_acceptance(
    objects: DataFrame, headers: DataFrame, extract_runs: DataFrame
) -> DataFrame:
    """Check whether each run can be loaded. A failure in any of the seven tables rejects the entire run."""

    def count_failing_tables(check_column: str) -> str:
        return f"{len(SOURCE_NAMES)} - count_if({check_column} AND table_name IN ({quoted(SOURCE_NAMES)}))"

    return (
        _build_cursor_chains(objects, headers, extract_runs)
        .groupBy(*RUN_KEY)
        .agg(
            *aliased_columns(
                found_pages=total("found_pages"),
                faulty_pages=total("found_pages - valid_pages"),
                source_rows=total("source_rows"),
                incomplete_tables=count_failing_tables("is_complete"),
                discontinuous_tables=count_failing_tables("is_continuous"),
            )
        )
        .selectExpr(
            "*",
            "faulty_pages + incomplete_tables + discontinuous_tables = 0 AS is_accepted",
        )
    )
