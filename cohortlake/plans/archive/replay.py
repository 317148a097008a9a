"""Row-level reconciliation that checks whether staging can be rebuilt from the archive."""

from pyspark.sql import DataFrame

from cohortlake.catalog import MANIFEST, SOURCE_TABLES, SourceTable, Tables
from cohortlake.functions.expressions import aliased_columns
from cohortlake.operators.joins import lookup_join, union_by_name
from cohortlake.plans.archive.pages import (
    flatten_validated,
    inspect_pages,
    filter_by_table,
)
from cohortlake.sources.scratch import materialize

_ROW_COUNTS = ("identical_rows", "conflicting_rows", "unstaged_rows", "unarchived_rows")

# Maps each page header column to the corresponding manifest expression.
_MANIFEST_COLUMNS = {
    "table_name": "table_name",
    "load_type": "source_load_type",
    "run_id": "source_run_id",
    "page_number": "source_page_number",
    "since": "source_cursor_start",
    "next_since": "source_cursor_end",
    "row_count": "bigint(source_row_count)",
    "has_more": "source_has_more",
    "extracted_at": "extracted_at",
}


def _compare_rows(
    objects_df: DataFrame,
    valid_headers_df: DataFrame,
    staged_df: DataFrame,
    table: SourceTable,
) -> DataFrame:
    """Return partial reconciliation counts for one table's pages, to be summed per page.

    Raw ids are unique in staging, so a page's unarchived count is the number of rows staged under its key, minus
    its distinct archived ids that are staged under that key. Row contents are compared by a SHA-256 digest, which
    keeps long values out of the join.
    """
    digest_expr = f"unhex(sha2(to_json(array({', '.join(table.source_columns)})), 256))"
    archived_digests_df = flatten_validated(objects_df, valid_headers_df, table).select(
        "source_s3_key", "_raw_row_id", *aliased_columns(content=digest_expr)
    )
    staged_digests_df = staged_df.selectExpr(
        "_raw_row_id", f"{digest_expr} AS staged_content", "source_s3_key AS staged_key"
    )
    counts_df = (
        lookup_join(archived_digests_df, staged_digests_df, "_raw_row_id")
        .groupBy("source_s3_key")
        .agg(
            *aliased_columns(
                identical_rows="count_if(content = staged_content)",
                conflicting_rows="count_if(content != staged_content)",
                unstaged_rows="count_if(staged_content IS NULL)",
                # The set is bounded by the size of one page, which already fit in a single column value.
                unarchived_rows="-bigint(size(collect_set(IF(staged_key = source_s3_key, _raw_row_id, NULL))))",
            )
        )
    )
    return union_by_name(
        [
            counts_df,
            filter_by_table(staged_df, table)
            .groupBy("source_s3_key")
            .agg(*aliased_columns(unarchived_rows="count(*)")),
        ]
    )


def audit_replay(objects_df: DataFrame, staging_tables: Tables) -> DataFrame:
    """Report whether each page in the archive or manifest is still valid, and reconcile its rows with staging."""
    headers_df = materialize(
        inspect_pages(objects_df).filter("page_number IS NOT NULL"), "headers"
    )
    valid_headers_df = headers_df.filter("fault IS NULL")
    manifest_fields = ", ".join(
        f"{column} AS {name}" for name, column in _MANIFEST_COLUMNS.items()
    )
    partial_dfs = [
        headers_df.selectExpr(
            "source_s3_key",
            "fault IS NULL AS is_valid",
            f"struct({', '.join(_MANIFEST_COLUMNS)}) AS page",
        ),
        staging_tables[MANIFEST].selectExpr(
            "source_s3_key", f"struct({manifest_fields}) AS entry"
        ),
        *(
            _compare_rows(
                objects_df, valid_headers_df, staging_tables[table.staging_name], table
            )
            for table in SOURCE_TABLES
        ),
    ]
    metadata_aggs = {name: f"max({name})" for name in ("is_valid", "page", "entry")}
    return (
        union_by_name(partial_dfs)
        .groupBy("source_s3_key")
        .agg(
            *aliased_columns(
                **metadata_aggs, **{name: f"sum({name})" for name in _ROW_COUNTS}
            )
        )
        .filter("page IS NOT NULL OR entry IS NOT NULL")
        .selectExpr(
            "source_s3_key",
            "coalesce(page.table_name, entry.table_name) AS table_name",
            "entry IS NOT NULL AS in_manifest",
            "CASE is_valid WHEN true THEN 'valid' WHEN false THEN 'invalid' ELSE 'gone' END AS archive_state",
            *(
                f"IF(is_valid, coalesce({name}, 0), NULL) AS {name}"
                for name in _ROW_COUNTS
            ),
            "IF(is_valid, page = entry, NULL) AS manifest_matches",
        )
    )
