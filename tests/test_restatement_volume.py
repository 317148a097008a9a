"""Tests that comparing two published snapshots keeps task size bounded as reports grow."""

from datetime import date

from cohortlake.plans.reporting import restatements
from cohortlake.plans.reporting.cutoff import Cutoff
from cohortlake.plans.reporting.datasets import REPORT_GRAINS
from tests.comparison import rows_of
from tests.usage import collect_stage_metrics


def test_restatement_task_count_scales_with_report_size(spark, monkeypatch):
    def build_reports(row_count, metric_expr):
        reports = {"reporting_cutoff": Cutoff(date(2024, 1, 31)).as_frame(spark)}
        for report_name, (
            date_column,
            metrics,
        ) in restatements.RESTATEMENT_METRICS.items():
            column_exprs = (
                dict.fromkeys(REPORT_GRAINS[report_name], "id")
                | {date_column: "DATE '2024-01-01'"}
                | dict.fromkeys(metrics, metric_expr)
            )
            df = spark.range(row_count if report_name == "customer_value_report" else 0)
            reports[report_name] = df.selectExpr(
                *(f"{expr} AS {name}" for name, expr in column_exprs.items())
            )
        return reports

    def measure_max_tasks(row_count):
        restatements_df = restatements.find_restatements(
            build_reports(row_count, "1"), build_reports(row_count, "IF(id < 3, 2, 1)")
        )
        stage_metrics = collect_stage_metrics(
            spark,
            lambda: rows_of(
                restatements_df, "value_before", "difference", "restated_rows"
            ),
        )
        assert stage_metrics.result == [(row_count, 3, 3)] * 2
        return stage_metrics.most_tasks

    monkeypatch.setattr(restatements, "TASK_BYTES", 2**13)
    assert measure_max_tasks(40_000) > 2 * measure_max_tasks(10_000)
