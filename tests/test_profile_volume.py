"""Tests that column profiling keeps task size bounded as staging tables grow."""

from cohortlake.catalog import PAYMENTS
from cohortlake.plans.quality import profiles
from cohortlake.sources.folder import Folder
from tests.comparison import rows_of
from tests.usage import deliveries, collect_stage_metrics


def test_profiling_task_count_scales_with_table_size(spark, empty_dir, monkeypatch):
    def measure_max_tasks(row_count):
        payments_df = deliveries(
            spark,
            PAYMENTS,
            row_count,
            payment_id="concat(IF(id % 2 = 0, 'p', ' P'), (id - 1) DIV 2)",
        )
        profile_df = profiles.profile_columns(
            {**Folder(spark, empty_dir), PAYMENTS.staging_name: payments_df}
        )
        stage_metrics = collect_stage_metrics(
            spark,
            lambda: rows_of(
                profile_df,
                "column_name",
                "deliveries",
                "raw_labels",
                "normalized_labels",
            ),
        )
        assert {
            ("payment_id", row_count, row_count, row_count // 2),
            ("amount", row_count, 0, 0),
        } <= set(stage_metrics.result)
        return stage_metrics.most_tasks

    monkeypatch.setattr(profiles, "TASK_BYTES", 2**13)
    assert measure_max_tasks(40_000) > 2 * measure_max_tasks(10_000)
