"""Build the issue ledger, with one row per delivery and data quality issue.

Deliveries from all tables are projected to a common schema and checked together. Most have no findings and a
unique key, so a cheap pass over hashed keys first filters them down to issue candidates. Only the candidates
are ranked by version and compared by content.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from cohortlake.catalog import SOURCE_TABLES, SourceTable, Tables
from cohortlake.functions.expressions import all_not_null
from cohortlake.operators import bloom
from cohortlake.operators.joins import lookup_join, union_by_name
from cohortlake.operators.ranking import flag_superseded
from cohortlake.plans.model.conform import (
    ARRIVAL_ORDER,
    get_current_keys,
    resolve_foreign_key,
    cast_deliveries,
)
from cohortlake.plans.quality.value_rules import (
    LEDGER_RULES,
    NO_FINDINGS,
    Rule,
    findings,
    with_unparseable_findings,
    with_value_findings,
)
from cohortlake.sources.scratch import materialize

ISSUE_KEY = ("source_table", "raw_row_id", "column_name", "issue_code")

# Skew threshold: a key with more deliveries than this is deduplicated across tasks instead of in a single task.
MAX_RIVALS_IN_TASK = 25_000

# Deduplication specs: (partition column, ordering expression, flag column set on all but the top-ranked row).
_DEDUP_BY_CONTENT = ("digest", "arrival", "is_repeat")
_DEDUP_BY_VERSION = ("identity", "struct(version, arrival)", "has_lost")

_DUPLICATE_RULE = Rule(
    "__row__", "exact_duplicate", "is_repeat", "CAST(NULL AS STRING)"
)
_SUPERSEDED_RULE = Rule(
    "__row__", "superseded_delivery", "has_own_key AND has_lost", "CAST(NULL AS STRING)"
)


def find_value_issues(staging: Tables) -> DataFrame:
    """Return issues for missing, blank, malformed and inconsistent values."""
    return _build_issue_rows(
        staging, _with_value_findings(staging, list(LEDGER_RULES)), []
    )


def find_exact_duplicates(staging: Tables) -> DataFrame:
    """Return issues for all but the latest delivery in each group with identical raw content."""
    return _build_issue_rows(staging, _with_empty_findings(staging), [_DUPLICATE_RULE])


def superseded(staging: Tables) -> DataFrame:
    """Return issues for deliveries superseded by another delivery with the same business key."""
    return _build_issue_rows(staging, _with_empty_findings(staging), [_SUPERSEDED_RULE])


def build_issue_ledger(staging: Tables, is_prefiltered: bool = False) -> DataFrame:
    """Build the combined ledger of value issues, exact duplicates and superseded deliveries.

    Issue candidates are materialized so that reading the ledger doesn't rescan staging. Set ``is_prefiltered``
    if staging has already been filtered; the candidates are then only materialized if there are hot keys.
    """
    return _build_issue_rows(
        staging,
        _with_value_findings(staging, SOURCE_TABLES),
        [_DUPLICATE_RULE, _SUPERSEDED_RULE],
        is_prefiltered,
    )


def find_unparseable_values(staging: Tables) -> DataFrame:
    """Return issues for non-blank values that parse to null. These rows aren't part of the ledger."""
    checked_tables = {
        table: with_unparseable_findings(staging[table.staging_name], table)
        for table in SOURCE_TABLES
    }
    return _build_issue_rows(staging, checked_tables, [])


def key_as_text(columns: Sequence[str]) -> str:
    """Return a SQL expression that concatenates typed key columns into a string, or null if any is null."""
    return (
        "concat("
        + ", '|', ".join(f"CAST({column} AS STRING)" for column in columns)
        + ")"
    )


def _with_value_findings(
    staging: Tables, tables: Sequence[SourceTable]
) -> dict[SourceTable, DataFrame]:
    return {
        table: with_value_findings(staging[table.staging_name], table, staging)
        for table in tables
    }


def _with_empty_findings(staging: Tables) -> dict[SourceTable, DataFrame]:
    return {
        table: staging[table.staging_name].selectExpr("*", f"{NO_FINDINGS} AS findings")
        for table in SOURCE_TABLES
    }


def _build_issue_rows(
    staging: Tables,
    checked_tables: Mapping[SourceTable, DataFrame],
    row_rules: Sequence[Rule],
    is_prefiltered: bool = False,
) -> DataFrame:
    """Build one issue row for each existing finding and each violation of ``row_rules``."""
    tables = [
        _to_common_schema(staged, table, staging)
        for table, staged in checked_tables.items()
    ]
    key_counts = (
        union_by_name(deliveries.select("key_hash") for deliveries in tables)
        .groupBy("key_hash")
        .count()
    )
    duplicate_keys = materialize(key_counts.filter("count > 1"), "contested")
    compares_content = _DUPLICATE_RULE in row_rules
    # Replace the raw content with a SHA-256 digest to avoid storing or shuffling it again.
    digest_exprs = (
        ["unhex(sha2(concat(source_table, to_json(content)), 256)) AS digest"]
        if compares_content
        else []
    )
    candidates = _select_issue_candidates(tables, duplicate_keys).selectExpr(
        "* EXCEPT (content)", *digest_exprs
    )
    dedup_specs = (
        [_DEDUP_BY_CONTENT, _DEDUP_BY_VERSION] if digest_exprs else [_DEDUP_BY_VERSION]
    )
    ranked = _with_dedup_flags(candidates, duplicate_keys, dedup_specs, is_prefiltered)
    return ranked.selectExpr(
        "*", f"inline(concat(findings, {findings(row_rules)}))"
    ).selectExpr(
        "source_table",
        "raw_row_id",
        "business_key",
        "column_name",
        "issue_code",
        "raw_value",
        "identity IS NOT NULL AND NOT has_lost AS is_selected_delivery",
        "source_s3_key",
        "source_run_id",
    )


def _to_common_schema(
    staged: DataFrame, table: SourceTable, staging: Tables
) -> DataFrame:
    """Project a table's deliveries to the common schema used to build the ledger."""
    raw_key = ", ".join(f"trim({column})" for column in table.key)
    business_key = (
        f"concat_ws('|', {raw_key})"
        if len(table.key) > 1
        else f"coalesce({raw_key}, '<null>')"
    )
    # Exclude columns added later, so that duplicates are still detected after schema evolution.
    content = ", ".join(
        column for column in table.source_columns if column not in table.added_later
    )
    typed = cast_deliveries(
        staged,
        table,
        f"{business_key} AS business_key",
        f"array({content}) AS content",
        "findings",
    )

    # Deliveries that share a placeholder key are deduplicated on it, but aren't versions of the same record.
    has_own_key = all_not_null(table.key)
    for key in table.foreign_keys:
        if key.column in table.key:
            typed = resolve_foreign_key(
                typed, key, get_current_keys(staging, key.parent)
            )
            has_own_key += f" AND {key.column} != {key.if_unmatched}"

    return typed.selectExpr(
        f"'{table.name}' AS source_table",
        "selected_raw_row_id AS raw_row_id",
        "business_key",
        "source_s3_key",
        "source_run_id",
        f"concat({key_as_text(table.key)}, '|{SOURCE_TABLES.index(table)}') AS identity",
        f"xxhash64('{table.name}', {key_as_text(table.key)}) AS key_hash",
        f"{has_own_key} AS has_own_key",
        f"CAST(array({', '.join(table.version)}) AS ARRAY<BIGINT>) AS version",
        f"struct({', '.join(ARRIVAL_ORDER)}) AS arrival",
        "content",
        "findings",
    )


def _select_issue_candidates(
    tables: Sequence[DataFrame], duplicate_keys: DataFrame
) -> DataFrame:
    """Select deliveries with a finding or a duplicate key. A false positive only adds a harmless row.

    Deliveries aren't shuffled unless the number of duplicate keys exceeds the Bloom filter's capacity.
    """
    exceeds_bloom_capacity = duplicate_keys.count() > bloom.CAPACITY

    def filter_candidates(deliveries: DataFrame) -> DataFrame:
        flagged = bloom.flag_bloom_matches(
            deliveries, duplicate_keys, ["key_hash"], "is_likely"
        )
        candidates = flagged.filter("is_likely OR size(findings) > 0").drop("is_likely")
        if not exceeds_bloom_capacity:
            return candidates
        return (
            lookup_join(candidates, duplicate_keys, "key_hash")
            .filter("count IS NOT NULL OR size(findings) > 0")
            .drop("count")
        )

    return union_by_name(map(filter_candidates, tables))


def _with_dedup_flags(
    candidates: DataFrame,
    duplicate_keys: DataFrame,
    dedup_specs: Sequence[Sequence[str]],
    is_prefiltered: bool,
) -> DataFrame:
    """Add one flag per deduplication spec. Duplicates share a ``key_hash``, so one shuffle covers all but hot keys."""
    flags = [
        f"{key} IS NOT NULL AND {order_expr} < max({order_expr}) OVER (PARTITION BY key_hash, {key}) AS {flag}"
        for key, order_expr, flag in dedup_specs
    ]
    hot_keys = broadcast(
        duplicate_keys.filter(f"count > {MAX_RIVALS_IN_TASK}").select("key_hash")
    )
    has_hot_keys = not hot_keys.isEmpty()
    if has_hot_keys or not is_prefiltered:
        candidates = materialize(candidates, "shortlist")
    if not has_hot_keys:
        return candidates.repartition("key_hash").selectExpr("*", *flags)

    hot_key_rows, other_rows = (
        candidates.join(hot_keys, "key_hash", how) for how in ("left_semi", "left_anti")
    )
    for spec in dedup_specs:
        hot_key_rows = flag_superseded(hot_key_rows, *spec, "raw_row_id")
    return (
        other_rows.repartition("key_hash")
        .selectExpr("*", *flags)
        .unionByName(hot_key_rows)
    )
