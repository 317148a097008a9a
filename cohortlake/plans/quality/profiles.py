"""Staging table profiles: duplicate keys, column statistics and referential integrity."""

import string

from pyspark.sql import DataFrame

from cohortlake.catalog import SOURCE_TABLES, SourceTable, Tables
from cohortlake.functions.amounts import total
from cohortlake.functions.expressions import aliased_columns
from cohortlake.operators.joins import lookup_join, union_by_name
from cohortlake.operators.sizing import repartition_by_input_size, estimate_input_bytes
from cohortlake.plans.model.conform import get_current_keys
from cohortlake.plans.quality.ledger import key_as_text
from cohortlake.sources.folder import create_local_df, create_source_names_df

# Target staging input per column profiling task. Each task gets several hash buckets to balance partition sizes.
TASK_BYTES = 4 * 2**20
_BUCKETS_PER_TASK = 16
_MAX_BUCKETS = 2**24


def profile_deliveries(staging: Tables) -> DataFrame:
    """Count business keys per source table, and split excess deliveries into exact duplicates and corrections."""

    def select_key_and_content(table: SourceTable) -> DataFrame:
        key_expr = key_as_text([table.fields[column](column) for column in table.key])
        return staging[table.staging_name].selectExpr(
            f"'{table.name}' AS source_table",
            f"{key_expr} AS identity",
            f"array({', '.join(table.source_columns)}) AS content",
        )

    key_counts = (
        union_by_name(select_key_and_content(table) for table in SOURCE_TABLES)
        .groupBy("source_table", "identity")
        .agg(
            *aliased_columns(
                deliveries="count(*)",
                versions="count(DISTINCT IF(identity IS NULL, NULL, content))",
            )
        )
    )

    def aggregate_non_null_keys(agg_expr: str) -> str:
        return f"coalesce({agg_expr} FILTER (WHERE identity IS NOT NULL), 0)"

    return (
        union_by_name(
            [
                key_counts,
                create_source_names_df(key_counts.sparkSession, "source_table"),
            ]
        )
        .groupBy("source_table")
        .agg(
            *aliased_columns(
                staging_rows=total("deliveries"),
                keyless_rows=total("IF(identity IS NULL, deliveries, 0)"),
                business_keys="count(identity)",
                excess_deliveries=aggregate_non_null_keys("sum(deliveries - 1)"),
                exact_duplicate_excess=aggregate_non_null_keys(
                    "sum(deliveries - versions)"
                ),
                changed_excess=aggregate_non_null_keys("sum(versions - 1)"),
                max_deliveries_per_key=aggregate_non_null_keys("max(deliveries)"),
            )
        )
    )


def profile_columns(staging: Tables) -> DataFrame:
    """Compute null, blank and exact distinct counts (before and after normalisation) for each source column.

    Values are pre-aggregated within hash buckets of rows, so a frequent value is reduced to one row per bucket.
    Both the partial and the final aggregation get more tasks as staging grows, which keeps their hash tables small.
    """
    columns = [
        (table.name, column)
        for table in SOURCE_TABLES
        for column in table.source_columns
    ]

    def count_values_per_bucket(table: SourceTable) -> DataFrame:
        staged = staging[table.staging_name]
        num_buckets = int(
            min(
                _BUCKETS_PER_TASK * (estimate_input_bytes(staged) / TASK_BYTES + 1),
                _MAX_BUCKETS,
            )
        )
        bucketed = staged.selectExpr(
            f"pmod(xxhash64(_raw_row_id), {num_buckets}) AS lot", *table.source_columns
        )
        stack_args = ", ".join(
            f"{columns.index((table.name, column))}, {column}"
            for column in table.source_columns
        )
        return (
            repartition_by_input_size(bucketed, "lot", task_bytes=TASK_BYTES)
            .selectExpr(
                "lot",
                f"stack({len(table.source_columns)}, {stack_args}) AS (column_number, text)",
            )
            .groupBy("lot", "column_number", "text")
            .count()
        )

    # Lowercase A-Z only. For ASCII text, lower() gives the same result as translate() and is faster.
    lowercase_expr = (
        "IF(octet_length(text) = length(text), lower(text), "
        f"translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}'))"
    )
    normalized = union_by_name(map(count_values_per_bucket, SOURCE_TABLES)).selectExpr(
        "* EXCEPT (lot)", f"trim({lowercase_expr}) AS label"
    )
    value_stats = (
        repartition_by_input_size(
            normalized, "column_number", "label", task_bytes=TASK_BYTES
        )
        .groupBy("column_number", "label", "text")
        .agg(*aliased_columns(count="sum(count)"))
        .groupBy("column_number", "label")
        .agg(
            *aliased_columns(
                cells="sum(count)", spellings="count(*)", longest="max(length(text))"
            )
        )
    )
    column_lookup = create_local_df(
        value_stats.sparkSession,
        [(index, *names) for index, names in enumerate(columns)],
        "column_number INT, source_table STRING, column_name STRING",
    )
    profiles = (
        union_by_name([value_stats, column_lookup.select("column_number")])
        .groupBy("column_number")
        .agg(
            *aliased_columns(
                deliveries=total("cells"),
                null_values=total("IF(label IS NULL, cells, 0)"),
                blank_values=total("IF(label = '', cells, 0)"),
                raw_labels=total("IF(label != '', spellings, 0)"),
                normalized_labels="count_if(label != '')",
                max_length="max(longest)",
            )
        )
    )
    return column_lookup.join(profiles, "column_number").drop("column_number")


def profile_foreign_keys(staging: Tables) -> DataFrame:
    """Count the deliveries in which each foreign key is missing, unparseable, unmatched or matched.

    Deliveries are pre-aggregated by key value, so hot keys don't skew the join.
    """
    child_tables = [table for table in SOURCE_TABLES if table.foreign_keys]
    parent_tables = dict.fromkeys(
        key.parent for table in child_tables for key in table.foreign_keys
    )

    def unpivot_foreign_keys(table: SourceTable) -> DataFrame:
        key_structs = ", ".join(
            f"struct('{key.column}' AS column_name, '{key.parent.name}' AS parent, "
            f"{key_as_text([table.fields[key.column](key.column)])} AS value, "
            f"coalesce(trim({key.column}) != '', false) AS is_present)"
            for key in table.foreign_keys
        )
        return staging[table.staging_name].selectExpr(
            f"'{table.name}' AS source_table", f"inline(array({key_structs}))"
        )

    parent_keys = union_by_name(
        get_current_keys(staging, parent).selectExpr(
            f"'{parent.name}' AS parent",
            f"{key_as_text(parent.key)} AS value",
            "true AS is_matched",
        )
        for parent in parent_tables
    )
    group_columns = ("source_table", "column_name", "parent", "value", "is_present")
    value_counts = (
        union_by_name(map(unpivot_foreign_keys, child_tables))
        .groupBy(*group_columns)
        .count()
    )
    all_foreign_keys = create_local_df(
        parent_keys.sparkSession,
        [
            (table.name, key.column)
            for table in child_tables
            for key in table.foreign_keys
        ],
        "source_table STRING, column_name STRING",
    )
    is_unmatched = "value IS NOT NULL AND is_matched IS NULL"
    return (
        union_by_name(
            [
                lookup_join(value_counts, parent_keys, "parent", "value"),
                all_foreign_keys,
            ]
        )
        .groupBy("source_table", "column_name")
        .agg(
            *aliased_columns(
                deliveries=total("count"),
                absent=total("IF(NOT is_present, count, 0)"),
                unreadable=total("IF(is_present AND value IS NULL, count, 0)"),
                unmatched=total(f"IF({is_unmatched}, count, 0)"),
                matched=total("IF(is_matched, count, 0)"),
                distinct_unmatched_keys=f"count_if({is_unmatched})",
            )
        )
    )
