"""Tests that building the model shuffles each staged row at most once, regardless of the size of referenced tables."""

import pytest

from cohortlake.catalog import CUSTOMERS, PAYMENTS, PERIODS
from cohortlake.operators import bloom
from cohortlake.plans.model.conform import get_current_rows
from cohortlake.plans.quality import ledger
from cohortlake.sources.folder import Folder
from tests.builders import staging
from tests.comparison import rows_of
from tests.usage import (
    deliveries,
    collect_stage_metrics,
    create_low_broadcast_threshold_session,
)


def test_ledger_shuffles_only_keys_for_rows_without_duplicates_or_issues(spark):
    session = create_low_broadcast_threshold_session(spark)
    payments_df = deliveries(session, PAYMENTS, 10_000, payment_id="id % 9500")
    staging_tables = {**staging(session, {}), PAYMENTS.staging_name: payments_df}
    metrics = collect_stage_metrics(
        session,
        lambda: rows_of(
            ledger.build_issue_ledger(staging_tables).groupBy("issue_code").count()
        ),
    )
    assert metrics.result == [("exact_duplicate", 500), ("superseded_delivery", 500)]
    assert metrics.shuffled_rows < 13_000


@pytest.mark.parametrize(
    "module, limit", [(ledger, "MAX_RIVALS_IN_TASK"), (bloom, "CAPACITY")]
)
def test_ledger_is_unaffected_by_hot_keys_or_saturated_bloom_filter(
    spark, messy_dir, monkeypatch, module, limit
):
    expected = rows_of(ledger.build_issue_ledger(Folder(spark, messy_dir)))
    monkeypatch.setattr(module, limit, 2)
    assert rows_of(ledger.build_issue_ledger(Folder(spark, messy_dir))) == expected


def test_foreign_keys_to_large_parent_tables_do_not_reshuffle_child_rows(spark):
    session = create_low_broadcast_threshold_session(spark)
    foreign_keys = {
        "subscription_period_id": "id % 2000",
        "customer_id": "id % 2000 + 3",
    }
    staging_tables = {
        PAYMENTS.staging_name: deliveries(
            session, PAYMENTS, 20_000, payment_id="id", **foreign_keys
        ),
        PERIODS.staging_name: deliveries(
            session, PERIODS, 2_000, subscription_period_id="id"
        ),
        CUSTOMERS.staging_name: deliveries(session, CUSTOMERS, 2_000, customer_id="id"),
    }
    count_exprs = ("count(*)", "count(subscription_period_id)", "count(customer_id)")
    metrics = collect_stage_metrics(
        session,
        lambda: rows_of(get_current_rows(staging_tables, PAYMENTS), *count_exprs),
    )
    assert metrics.result == [(20_000, 19_990, 19_980)]
    assert metrics.shuffled_rows < 30_000


def test_orphan_key_detection_shuffles_each_distinct_foreign_key_once(
    spark, monkeypatch
):
    monkeypatch.setattr("cohortlake.plans.model.conform._SMALL_PARENT_BYTES", 0)
    foreign_key_expr = "IF(id % 2 = 0, NULL, id % 200)"
    staging_tables = {
        PAYMENTS.staging_name: deliveries(
            spark, PAYMENTS, 20_000, payment_id="id", customer_id=foreign_key_expr
        ),
        CUSTOMERS.staging_name: deliveries(spark, CUSTOMERS, 100, customer_id="id"),
    }
    metrics = collect_stage_metrics(
        spark,
        lambda: get_current_rows(
            staging_tables, PAYMENTS, ["payment_id", "customer_id"]
        ),
    )
    assert rows_of(metrics.result, "count(*)", "count(customer_id)") == [
        (20_000, 5_000)
    ]
    assert metrics.shuffled_rows < 500


def test_lookup_with_rare_matches_avoids_shuffling_unmatched_rows(spark):
    session = create_low_broadcast_threshold_session(spark)
    input_df = session.range(20_000).selectExpr("id", "IF(id % 7 = 1, NULL, id) AS key")
    lookup_df = session.range(1_000).selectExpr("int(7 * id) AS key", "id AS value")
    metrics = collect_stage_metrics(
        session,
        lambda: rows_of(
            bloom.lookup_rare(input_df, lookup_df, "key", "id"),
            "count(*)",
            "sum(value)",
        ),
    )
    assert metrics.result == [(20_000, 499_500)]
    assert metrics.shuffled_rows < 6_000
