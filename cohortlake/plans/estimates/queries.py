"""Estimates and predictions, derived from a directory of staging tables."""

from pyspark.sql import DataFrame, SparkSession

from cohortlake.catalog import ASSIGNMENTS, CAMPAIGNS, PAYMENTS, UNKNOWN_CAMPAIGN_ID
from cohortlake.plans.estimates import backtests, sketches
from cohortlake.plans.estimates.bootstrap import bootstrap_contribution_intervals
from cohortlake.plans.estimates.identity import build_identity_clusters
from cohortlake.plans.estimates.migration import forecast_plan_migration
from cohortlake.plans.estimates.significance import compute_lift_confidence
from cohortlake.plans.model.tables import StagedModel
from cohortlake.plans.reporting.datasets import Reporting
from cohortlake.plans.reporting.periods import get_plan_terms


def approx_campaign_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct people assigned and exposed to campaigns: in total, by channel, by quarter and by both."""
    model = StagedModel.of_folder(spark, data_dir)
    assignments = model.rows(
        ASSIGNMENTS,
        "campaign_id",
        "channel",
        "measurement_window_id",
        "prospect_key",
        "first_exposed_at",
        campaign_id=model.rows(CAMPAIGNS, "campaign_id", "channel"),
    )
    grouping_sets = {
        "total": [],
        "channel": ["channel"],
        "window": ["measurement_window_id"],
        "channel_window": ["channel", "measurement_window_id"],
    }
    return sketches.estimate_campaign_reach(
        assignments.filter(f"campaign_id != {UNKNOWN_CAMPAIGN_ID}"), grouping_sets
    )


def approx_customer_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate lifetime contribution percentiles by acquisition channel and whether the customer ever paid."""
    reporting = Reporting.of_folder(spark, data_dir)
    return sketches.estimate_value_quantiles(
        *reporting.several(
            "customer_monthly_contribution", "customers", "customer_paid_cohort"
        )
    )


def bootstrap_incremental_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for each campaign's incremental 90-day contribution per assigned person."""
    reporting = Reporting.of_folder(spark, data_dir)
    return bootstrap_contribution_intervals(
        *reporting.several("campaign_assignment_outcomes", "cutoff")
    )


def experiment_lift_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% interval for each finalized experiment's conversion lift and check for sample ratio mismatch."""
    return compute_lift_confidence(
        *Reporting.of_folder(spark, data_dir).several(
            "conversions", "campaigns", "cutoff"
        )
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts belonging to one person, linked transitively by shared prospect keys and email addresses."""
    return build_identity_clusters(StagedModel.of_folder(spark, data_dir))


def plan_migration_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the existing paying base and its margin over the next 24 months from observed plan transitions."""
    reporting = Reporting.of_folder(spark, data_dir)
    return forecast_plan_migration(
        reporting.customer_monthly_state, get_plan_terms(reporting.model)
    )


def churn_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each paying customer's churn probability and actual outcome for the last three complete months."""
    reporting = Reporting.of_folder(spark, data_dir)
    payments = reporting.model.rows(
        PAYMENTS, "customer_id", "payment_timestamp", "payment_status"
    )
    return backtests.predict_churn_propensity(
        reporting.customer_monthly_state, payments, reporting.cutoff
    )


def conversion_uplift_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each person's conversion uplift from treatment for the last two finalized quarters."""
    reporting = Reporting.of_folder(spark, data_dir)
    return backtests.predict_conversion_uplift(
        *reporting.several("conversions", "campaigns", "cutoff")
    )


def lifetime_value_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict first-year contribution per customer in the last three paid cohorts with a complete first year."""
    reporting = Reporting.of_folder(spark, data_dir)
    return backtests.predict_lifetime_value(
        *reporting.several(
            "customer_paid_cohort", "customer_monthly_contribution", "cutoff"
        )
    )
