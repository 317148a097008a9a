"""Tests that reports filter out unneeded rows before expensive operations."""

from cohortlake.plans.reporting.billing import find_failed_episodes
from cohortlake.sources.scratch import materialize
from tests.comparison import rows_of
from tests.usage import collect_stage_metrics


def test_sorts_payment_attempts_only_for_periods_with_failures(spark):
    payments_df = spark.range(20_000).selectExpr(
        "string(id) AS payment_id",
        "string(id DIV 2) AS subscription_period_id",
        "timestamp_seconds(3600 * id) AS payment_timestamp",
        "IF(id % 2 = 0, 'initial', 'retry') AS payment_type",
        "IF(id % 100 = 0, 'failed', 'succeeded') AS payment_status",
        *(f"1 AS {column}" for column in ("attempt_number", "customer_id", "plan_id")),
    )
    materialized_df = materialize(payments_df, "payments")
    stage_metrics = collect_stage_metrics(
        spark, lambda: rows_of(find_failed_episodes(materialized_df))
    )
    assert len(stage_metrics.result) == 200 and stage_metrics.result == rows_of(
        find_failed_episodes(payments_df)
    )
    assert stage_metrics.shuffled_rows < 2_000
