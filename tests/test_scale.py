"""Tests for the physical plan properties that determine performance on large, skewed data."""

import re

import pytest

from cohortlake.catalog import ASSIGNMENTS, CAMPAIGNS, CUSTOMERS, ForeignKey
from cohortlake.operators.joins import having_key, lookup_join
from cohortlake.operators.ordered import BLOCK_ROWS_SETTING, running_sum, with_preceding
from cohortlake.operators.skew import can_aqe_detect_skew
from cohortlake.plans.archive import queries as archive
from cohortlake.plans.model import queries as model
from cohortlake.plans.model.conform import resolve_foreign_key
from cohortlake.plans.reporting.datasets import GRAINS, Reporting
from cohortlake.session import configure
from cohortlake.sources.folder import create_local_df
from cohortlake.streaming.monitor import count_deliveries
from cohortlake.streaming.signups import match_signups
from tests.builders import staging
from tests.comparison import rows_of


@pytest.fixture
def cluster(spark):
    """Return a session with automatic broadcast joins disabled and an 8 KB skew threshold."""
    session = configure(spark.newSession())
    settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        BLOCK_ROWS_SETTING: "200",
    }
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def create_skewed_df(session):
    return session.range(0, 60_000, 1, 16).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS key"
    )


def get_max_partition_fraction(df):
    partition_ids = (
        df.selectExpr("*", "spark_partition_id() AS task").toArrow()["task"].to_pandas()
    )
    return partition_ids.value_counts(normalize=True).max()


def test_lookup_join_splits_hot_key_when_lookup_table_is_aggregated(cluster):
    lookup_df = (
        cluster.range(100_000).selectExpr("id DIV 2 AS key").groupBy("key").count()
    )
    assert (
        get_max_partition_fraction(
            lookup_join(create_skewed_df(cluster), lookup_df, "key")
        )
        < 0.1
    )


@pytest.mark.parametrize("key", ["IF(id % 5 = 0, id, NULL)", "IF(id % 3 = 0, 0, id)"])
def test_foreign_key_join_stays_balanced_when_aqe_cannot_detect_skew(cluster, key):
    cluster.conf.set("spark.sql.shuffle.partitions", "2001")
    assert not can_aqe_detect_skew(cluster)
    child_df = cluster.range(0, 60_000, 1, 16).selectExpr(
        "string(id) AS selected_raw_row_id", f"{key} AS customer_id"
    )
    parent_df = cluster.range(0, 30_000, 1, 1).selectExpr("id AS customer_id")
    resolved_df = resolve_foreign_key(
        child_df, ForeignKey("customer_id", CUSTOMERS), parent_df
    )
    actual = (
        resolved_df.selectExpr("customer_id", "spark_partition_id() AS task")
        .toArrow()
        .to_pandas()
    )
    assert actual["task"].value_counts(normalize=True).max() < 0.1
    assert (len(actual), actual["customer_id"].count()) == (
        60_000,
        child_df.where("customer_id < 30000").count(),
    )


def test_salted_join_matches_null_keys_and_narrower_key_types(cluster):
    cluster.conf.set("spark.sql.adaptive.enabled", "false")
    df = cluster.range(0, 9_000, 1, 16).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    lookup_df = create_local_df(
        cluster, [(7, "hot"), (None, "null"), (4, "cold")], "key INT, name STRING"
    )
    expected_counts = [("cold", 1), ("hot", 3_001), ("null", 3_000), (None, 2_998)]
    assert (
        rows_of(lookup_join(df, lookup_df, "key").groupBy("name").count())
        == expected_counts
    )
    assert having_key(df, lookup_df, "key").count() == 6_002


def test_match_signups_balances_hot_prospect_key_without_cross_join(cluster):
    def create_events_df(row_count, step_hours, key_expr, timestamp_column):
        timestamp_expr = (
            f"timestamp_seconds(id * {step_hours} * 3600) AS {timestamp_column}"
        )
        return cluster.range(0, row_count, 1, 4).selectExpr(
            "'hot' AS prospect_key", key_expr, timestamp_expr
        )

    # Each assignment matches the first 30 daily signups at or after its timestamp.
    assignments_df = create_events_df(
        3_000, 1, "string(id) AS assignment_id", "assigned_at"
    )
    matches_df = match_signups(
        assignments_df,
        create_events_df(3_000, 24, "id AS customer_id", "signup_timestamp"),
    )
    assert get_max_partition_fraction(matches_df) < 0.1
    assert rows_of(
        matches_df, "count(*)", "min(hours_to_signup)", "max(hours_to_signup)"
    ) == [(90_000, 0.0, 719.0)]


def test_monitor_aggregates_hot_campaign_key_before_lookup_join(cluster):
    batch_df = create_skewed_df(cluster).selectExpr(
        f"'{ASSIGNMENTS.name}' AS source_table",
        "DATE '2024-01-01' AS generated_for_date",
        "string(key % 1000) AS campaign_id",
        "0 AS issues",
        *(
            f"TIMESTAMP '2024-01-02' AS {prefix}_extracted_at"
            for prefix in ("first", "last")
        ),
    )
    counts_df = count_deliveries(
        batch_df, staging(cluster, {CAMPAIGNS: [{"campaign_id": "0"}]})
    )
    assert get_max_partition_fraction(counts_df) < 0.1
    assert rows_of(
        counts_df, "count(*)", "sum(deliveries)", "sum(flagged_deliveries)"
    ) == [(1_000, 60_000, 39_960)]


def test_running_aggregate_splits_hot_key_with_identical_timestamps(cluster):
    df = create_skewed_df(cluster).selectExpr("*", "TIMESTAMP '2024-01-01' AS at")
    numbered_df = with_preceding(df, "key", ["at", "id"], earlier=running_sum("1"))
    assert get_max_partition_fraction(numbered_df) < 0.1
    assert numbered_df.where("key = 0 AND coalesce(earlier, 0) != id / 3").isEmpty()


def test_deduplication_applies_partial_window_limit_before_shuffle(
    cluster, sample_dirs, plan_of
):
    assert re.search(
        r"row_number\(\), 1, Partial",
        plan_of(model.conform_payments(cluster, sample_dirs[0.001])),
    )


def test_reports_avoid_cross_joins_python_udfs_and_unbounded_broadcasts(
    cluster, sample_dirs, plan_of
):
    reporting = Reporting.of_folder(cluster, sample_dirs[0.001])
    for report_df in reporting.several(*GRAINS):
        plan = plan_of(report_df)
        assert not re.search("Cartesian|NestedLoop|Python|Pandas", plan)
        for columns in re.findall(r"\) BroadcastExchange\nInput \[\d+\]: (.*)", plan):
            assert re.search("_fences|_block", columns)


def test_archive_scans_prune_columns_parse_once_and_push_down_filters(
    spark, sample_dirs, plan_of
):
    assert "body" not in plan_of(archive.archive_inventory(spark, sample_dirs[0.001]))
    assert (
        plan_of(archive.run_acceptance(spark, sample_dirs[0.001])).count("parseJson")
        == 1
    )
    flatten_plan = plan_of(archive.flatten_campaign_pages(spark, sample_dirs[0.001]))
    assert re.search(
        r"PushedFilters: .*StringStartsWith\(source_s3_key,raw/historical/dim_campaign/",
        flatten_plan,
    )
