"""Conform raw text deliveries into current rows: cast columns, deduplicate by key and resolve foreign keys."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cohortlake.catalog import (
    ASSIGNMENTS,
    CAMPAIGNS,
    PERIODS,
    UNKNOWN_CAMPAIGN_ID,
    ForeignKey,
    SourceTable,
    Tables,
)
from cohortlake.functions.expressions import all_not_null, column_map, aliased_columns
from cohortlake.operators.joins import lookup_optional
from cohortlake.operators.ranking import KEY_HASH, first_per_key, with_key_hash
from cohortlake.operators.sizing import estimate_input_bytes, spread, will_be_broadcast
from cohortlake.sources.scratch import materialize

LINEAGE_COLUMNS = ("selected_raw_row_id", "source_s3_key", "source_run_id")

# Arrival order of typed deliveries. Raw row IDs sort numerically, so 10 comes after 9.
ARRIVAL_ORDER = ("extracted_at", "try_cast(selected_raw_row_id AS DECIMAL(38, 0))")

# Number of deliveries that latest_business_date checks before falling back to ranking the whole table.
LATEST_DELIVERIES = 100

# For parent tables up to this size, joining against all keys is cheaper than finding orphan keys first.
_SMALL_PARENT_BYTES = 2 * 2**20

# Unknown member of the campaign dimension, used for rows that reference a nonexistent campaign.
UNKNOWN_CAMPAIGN = {
    "campaign_id": str(UNKNOWN_CAMPAIGN_ID),
    "campaign_name": "'Unknown Campaign'",
    "channel": "'unknown'",
    "objective": "'unknown'",
    "primary_conversion_event": "'unknown'",
    "active_start_date": "DATE '1900-01-01'",
    "active_end_date": "CAST(NULL AS DATE)",
    "default_treatment_share": "CAST(0 AS DECIMAL(5, 4))",
    "is_evergreen": "false",
    "generated_for_date": "DATE '1900-01-01'",
    "selected_raw_row_id": "'__unknown__'",
    "source_s3_key": "'__synthetic__'",
    "source_run_id": "'__synthetic__'",
}

# Cross-column rules that null out values inconsistent with another column of the same row.
_ROW_RULES = {
    PERIODS: {
        "period_end_timestamp": "IF(end_reason IS NULL, NULL, period_end_timestamp)",
        "end_reason": "IF(period_end_timestamp IS NULL, NULL, end_reason)",
    },
    ASSIGNMENTS: {
        "first_exposed_at": "IF(first_exposed_at < assigned_at, NULL, first_exposed_at)"
    },
}


class DedupCandidates(NamedTuple):
    """A table's deliveries, split into possible duplicates (``contested``) and rows with unique keys (``unopposed``)."""

    contested: DataFrame
    unopposed: DataFrame


def model_columns(table: SourceTable) -> list[str]:
    """Return the column names of a table's current rows."""
    return [*table.fields, "generated_for_date", *LINEAGE_COLUMNS]


def unknown_campaign(spark: SparkSession) -> DataFrame:
    return spark.sql(
        "SELECT "
        + ", ".join(
            f"{value} AS {column}" for column, value in UNKNOWN_CAMPAIGN.items()
        )
    )


def _conversion_event_expr() -> str:
    """Return SQL for the conversion event, inferred from the objective for deliveries that predate the column."""
    inferred = (
        f"CASE {CAMPAIGNS.fields['objective']('objective')} WHEN 'acquisition' THEN 'registration' "
        "WHEN 'free-to-paid conversion' THEN 'first_paid_start' END"
    )
    explicit = CAMPAIGNS.fields["primary_conversion_event"]("primary_conversion_event")
    return f"IF(primary_conversion_event IS NULL, {inferred}, {explicit})"


def cast_deliveries(
    staged_df: DataFrame, table: SourceTable, *extra_exprs: str
) -> DataFrame:
    """Cast each column of the staged deliveries independently. ``extra_exprs`` are evaluated on the raw text."""
    cast_exprs = {
        column: parser(column) for column, parser in table.source_columns.items()
    }
    if table is CAMPAIGNS:
        cast_exprs["primary_conversion_event"] = _conversion_event_expr()
    return staged_df.selectExpr(
        *(f"{sql} AS {column.lstrip('_')}" for column, sql in cast_exprs.items()),
        "_raw_row_id AS selected_raw_row_id",
        "source_s3_key",
        "source_run_id",
        "extracted_at",
        *extra_exprs,
    )


def deduplicate_deliveries(typed_df: DataFrame, table: SourceTable) -> DataFrame:
    """Keep the typed delivery with the highest version per business key, breaking ties by latest arrival."""
    order_by = ", ".join(
        f"{expression} DESC NULLS LAST"
        for expression in (*table.version, *ARRIVAL_ORDER)
    )
    return first_per_key(typed_df.filter(all_not_null(table.key)), table.key, order_by)


def get_current_keys(staging: Tables, table: SourceTable) -> DataFrame:
    """Return the keys that have a current row. Every parseable key has one, so no ranking is needed."""
    keys = staging[table.staging_name].selectExpr(
        *(f"{table.fields[key](key)} AS {key}" for key in table.key)
    )
    return keys.filter(all_not_null(table.key)).distinct()


def join_parent(
    df: DataFrame, foreign_key: ForeignKey, parent_df: DataFrame, salt_column: str
) -> DataFrame:
    """Join the parent's attributes and add ``_is_matched`` (true or null). Null keys are salted by ``salt_column``."""
    (parent_key,) = foreign_key.parent.key
    attributes = [column for column in parent_df.columns if column != parent_key]
    lookup_df = parent_df.selectExpr(
        f"{parent_key} AS {foreign_key.column}", *attributes, "true AS _is_matched"
    )
    return lookup_optional(df, lookup_df, foreign_key.column, salt_column)


def _replace_unmatched_keys(
    df: DataFrame, foreign_key: ForeignKey, is_matched: str
) -> DataFrame:
    column = foreign_key.column
    if_null, if_unmatched = (
        "NULL" if key is None else key
        for key in (foreign_key.if_null, foreign_key.if_unmatched)
    )
    resolved = f"CASE WHEN {column} IS NULL THEN {if_null} WHEN {is_matched} THEN {column} ELSE {if_unmatched} END"
    return df.withColumns(column_map(**{column: resolved}))


def resolve_foreign_key(
    df: DataFrame, foreign_key: ForeignKey, parent_df: DataFrame
) -> DataFrame:
    """Replace orphan foreign keys and add the parent's attributes. No rows are dropped."""
    joined = join_parent(df, foreign_key, parent_df, "selected_raw_row_id")
    return _replace_unmatched_keys(joined, foreign_key, "_is_matched").drop(
        "_is_matched"
    )


def with_dedup_hash(staging: Tables, table: SourceTable, hash_column: str) -> DataFrame:
    """Add a business key hash to a table's staged deliveries. Duplicates and versions of one key share a hash."""
    key_aliases = {column: f"_typed_{column}" for column in table.key}
    cast_exprs = (
        f"{table.fields[column](column)} AS {alias}"
        for column, alias in key_aliases.items()
    )
    df = staging[table.staging_name].selectExpr(
        "*", *cast_exprs, "_raw_row_id AS selected_raw_row_id"
    )
    for key in table.foreign_keys:
        if key.column in key_aliases:
            df = resolve_foreign_key(
                df,
                replace(key, column=key_aliases[key.column]),
                get_current_keys(staging, key.parent),
            )
    hashed = df.selectExpr(
        "*", f"xxhash64({', '.join(key_aliases.values())}) AS {hash_column}"
    )
    return hashed.drop(*key_aliases.values(), "selected_raw_row_id")


def _find_orphan_keys(
    foreign_key: ForeignKey, staging: Tables, table: SourceTable
) -> DataFrame:
    """Return the foreign key values that are missing from the parent table.

    Avoids an anti join, which Catalyst would push below the aggregation, shuffling one key per delivery.
    """

    def select_keys(source: SourceTable, column: str, is_parent: bool) -> DataFrame:
        key = source.fields[column](column)
        return staging[source.staging_name].selectExpr(
            f"{key} AS key", f"{is_parent} AS is_parent"
        )

    parent = foreign_key.parent
    all_keys = select_keys(table, foreign_key.column, False).union(
        select_keys(parent, *parent.key, True)
    )
    # A filter on the key itself would be pushed down to the scans, which would then parse each key twice.
    return (
        all_keys.groupBy("key")
        .agg(*aliased_columns(dangling="IF(any(is_parent), NULL, key)"))
        .select("dangling")
        .dropna()
    )


def _resolve_in_staging(
    df: DataFrame, foreign_key: ForeignKey, staging: Tables, table: SourceTable
) -> DataFrame:
    """Like ``resolve_foreign_key``, but against all staged parent keys. ``df`` must come from the table's deliveries.

    For a large parent, orphan keys are found first using only the two key columns. There are usually
    few enough to broadcast, which avoids shuffling the full rows for each foreign key.
    """
    column = foreign_key.column
    parent_keys = get_current_keys(staging, foreign_key.parent)

    def resolve_against(keys: DataFrame, is_matched: str) -> DataFrame:
        lookup_df = keys.toDF(column).selectExpr(column, "true AS _is_listed")
        if will_be_broadcast(lookup_df):
            # A broadcast join has no shuffle, so null keys need no salting, and an unsalted lookup is faster.
            joined = df.join(lookup_df, column, "left")
        else:
            joined = lookup_optional(df, lookup_df, column, "selected_raw_row_id")
        return _replace_unmatched_keys(joined, foreign_key, is_matched).drop(
            "_is_listed"
        )

    if estimate_input_bytes(parent_keys) <= _SMALL_PARENT_BYTES and will_be_broadcast(
        parent_keys
    ):
        return resolve_against(parent_keys, "_is_listed")
    return resolve_against(
        materialize(_find_orphan_keys(foreign_key, staging, table), "dangling"),
        "_is_listed IS NULL",
    )


def get_current_rows(
    staging: Tables,
    table: SourceTable,
    columns: Sequence[str] = (),
    parents: Mapping[str, DataFrame] | None = None,
    candidates: DedupCandidates | None = None,
) -> DataFrame:
    """Return one typed row per business key. ``columns`` defaults to all model columns and may include ``KEY_HASH``.

    Only the foreign keys among these columns are resolved, so no other staging table is read.
    ``parents`` maps a foreign key column to the parent's current rows. A single join then resolves the key
    and adds the parent's attributes, which are null for unmatched rows.
    If ``candidates`` is given, only the possible duplicates are sorted and shuffled.
    """
    columns = list(columns or model_columns(table))
    parents = parents or {}

    def resolve_keys(df: DataFrame, target_columns: Sequence[str]) -> DataFrame:
        for key in table.foreign_keys:
            if key.column in target_columns and key.column in parents:
                df = resolve_foreign_key(df, key, parents[key.column])
            elif key.column in target_columns:
                df = _resolve_in_staging(df, key, staging, table)
        return df

    def prepare_deliveries(staged_df: DataFrame) -> DataFrame:
        # Resolve foreign keys within the business key first, since they determine which deliveries are duplicates.
        df = resolve_keys(cast_deliveries(staged_df, table), table.key)
        return with_key_hash(df, table.key) if KEY_HASH in columns else df

    dedup_input = candidates.contested if candidates else staging[table.staging_name]
    df = deduplicate_deliveries(
        prepare_deliveries(spread(dedup_input, "_raw_row_id", from_bytes=2**19)), table
    )
    if candidates:
        df = df.unionByName(
            prepare_deliveries(candidates.unopposed).filter(all_not_null(table.key))
        )
    if table in _ROW_RULES:
        df = df.withColumns(column_map(**_ROW_RULES[table]))
    if table is CAMPAIGNS:
        df = df.unionByName(unknown_campaign(df.sparkSession), allowMissingColumns=True)
    df = resolve_keys(df, [column for column in columns if column not in table.key])
    return df.selectExpr(*columns)


def get_max_business_date(df: DataFrame) -> date | None:
    ((max_date,),) = df.selectExpr("max(generated_for_date)").collect()
    return max_date


def latest_business_date(staging: Tables, table: SourceTable) -> date | None:
    """Return the maximum business date among a table's current rows, almost always without a full shuffle.

    Only the keys of the top few deliveries by date are ranked. The earliest of those dates is an upper
    bound for all other keys, so the result is final if one of these current rows is on or after it.
    If all of them were superseded by rows with earlier dates, this falls back to ranking the whole table.
    """
    key = table.key[0]
    current_df = get_current_rows(staging, table, [key, "generated_for_date"])
    latest_deliveries = (
        cast_deliveries(staging[table.staging_name], table)
        .selectExpr("generated_for_date", f"xxhash64({key}) AS key_hash")
        .orderBy("generated_for_date", ascending=False)
        .limit(LATEST_DELIVERIES)
        .collect()
    )
    dated_deliveries = [
        delivery for delivery in latest_deliveries if delivery.generated_for_date
    ]
    if not dated_deliveries:
        return None
    hashes = ", ".join(str(delivery.key_hash) for delivery in dated_deliveries)
    max_date = get_max_business_date(
        current_df.filter(f"xxhash64({key}) IN ({hashes})")
    )
    return (
        max_date
        if max_date and max_date >= dated_deliveries[-1].generated_for_date
        else get_max_business_date(current_df)
    )
