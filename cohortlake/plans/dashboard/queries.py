"""Dashboard measures at their default aggregation levels, derived from a directory of staging tables."""

from pyspark.sql import DataFrame, SparkSession

from cohortlake.operators.joins import union_by_name
from cohortlake.plans.reporting.campaigns import join_campaign_attributes
from cohortlake.plans.reporting.datasets import Reporting


def _year_plan_grouping_sets(plan_column: str) -> dict[str, list[str]]:
    return {
        "total": [],
        "year": ["calendar_year"],
        "plan": [plan_column],
        "year_plan": ["calendar_year", plan_column],
    }
