"""Data quality guards for strict daily runs. They report exactly what must be fixed before publishing."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame

from cohortlake.catalog import WATERMARKS
from cohortlake.jobs.staging import Load
from cohortlake.operators.joins import union_by_name
from cohortlake.plans.archive.loading import unreached_cursors
from cohortlake.plans.quality.constraints import reversed_rows
from cohortlake.sources.folder import create_local_df
from cohortlake.sources.scratch import materialize

_SCHEMA = (
    "guard STRING, table_name STRING, business_key STRING, raw_row_id STRING, source_s3_key STRING, "
    "found_cursor BIGINT, expected_cursor BIGINT"
)


def _evaluate_guards(
    load: Load, failed_readiness_rules: Sequence[str]
) -> Iterator[tuple[str, DataFrame]]:
    yield "final_watermark", unreached_cursors(
        load.after[WATERMARKS], load.pages, load.extract_runs
    )
    failed_tables = {rule.rpartition(".")[0] for rule in failed_readiness_rules}
    yield "readiness", create_local_df(
        load.after.spark, zip(failed_tables), "table_name STRING"
    )
    yield "constraint", reversed_rows(load.after)


def find_blockers(load: Load, failed_readiness_rules: Sequence[str]) -> DataFrame:
    """Return all violations from the first guard that fails after a load is applied.

    The guards check, in order, for watermarks that don't match the ending cursor of the latest newly loaded
    run, tables that fail readiness rules, and current campaigns and periods that end before they start.
    """
    empty_df = create_local_df(load.after.spark, [], _SCHEMA)
    for guard, violations in _evaluate_guards(load, failed_readiness_rules):
        violations = materialize(
            union_by_name(
                [empty_df, violations.selectExpr("*", f"'{guard}' AS guard")]
            ),
            "blockers",
        )
        if not violations.isEmpty():
            return violations
    return empty_df
