"""Queries that build each helper dataset and report from a folder of staging tables.

Some published datasets also include dimension columns for grouping, which these queries omit.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cohortlake.catalog import PAYMENTS, SEGMENTS
from cohortlake.concurrency import run_concurrently
from cohortlake.plans.model.conform import deduplicate_deliveries, cast_deliveries
from cohortlake.plans.model.tables import StagedModel
from cohortlake.plans.reporting import lifecycle, payments, reconcile, revenue, value
from cohortlake.plans.reporting.campaigns import (
    ARMS,
    CAMPAIGN_ATTRIBUTES,
    VALUE_COMPONENTS,
    compute_conversion_horizon,
)
from cohortlake.plans.reporting.datasets import HELPER_GRAINS, Reporting
from cohortlake.plans.reporting.funnel import build_signup_funnel
from cohortlake.plans.reporting.outcomes import WINDOW_COLUMNS
from cohortlake.plans.reporting.periods import get_plan_terms
from cohortlake.plans.reporting.restatements import (
    RESTATEMENT_METRICS,
    find_restatements,
)
from cohortlake.sources.folder import Folder, filter_historical
from cohortlake.sources.scratch import scratch_path
from cohortlake.sources.store import TableStore


def reporting_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last date covered by all business sources and the midnight timestamp at the end of that date."""
    return Reporting.of_folder(spark, data_dir).reporting_cutoff


def customer_paid_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first paid period, cohort month and attributes of every customer who has ever paid."""
    return Reporting.of_folder(spark, data_dir, stored=()).customer_paid_cohort


def new_paid_customers_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count first-time paying customers by month, acquisition channel, first campaign and first paid plan."""
    return Reporting.of_folder(spark, data_dir, stored=()).new_paid_customers_monthly


def reactivation_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paid reactivations after a cancellation, with the number of days the customer was inactive."""
    return Reporting.of_folder(spark, data_dir, stored=()).reactivations


def plan_transitions_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly plan transitions: conversions, upgrades, downgrades and cancellations."""
    return lifecycle.count_plan_transitions(
        Reporting.of_folder(spark, data_dir, stored=()).successions
    )


def reactivation_rate_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly rate at which cancelled customers reactivate on a paid plan."""
    return lifecycle.compute_reactivation_rate(
        *Reporting.of_folder(spark, data_dir, stored=()).several(
            "successions", "cutoff"
        )
    )


def customer_monthly_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return opening and closing plan, churn, plan changes, reactivations and tenure per paying customer and month."""
    return Reporting.of_folder(spark, data_dir).customer_monthly_state.drop(
        *lifecycle.STATE_ATTRIBUTES
    )


def monthly_paid_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return opening and closing paying customers, churn, plan changes and reactivations by month and segment."""
    return Reporting.of_folder(spark, data_dir).monthly_paid_movement


def recurring_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down changes in list-price MRR by new, reactivated, churned and changed subscriptions."""
    reporting = Reporting.of_folder(spark, data_dir)
    return revenue.build_recurring_revenue_bridge(
        reporting.customer_monthly_state, get_plan_terms(reporting.model)
    )


def prorated_service_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prorate each plan's monthly service cost over the months covered by a customer's periods."""
    return value.compute_service_cost(
        *Reporting.of_folder(spark, data_dir, stored=()).several("periods", "cutoff")
    )


def customer_monthly_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue, refunds, cost and contribution per customer, imputing missing amounts at list price."""
    return Reporting.of_folder(spark, data_dir).customer_monthly_contribution


def customer_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly contribution per known customer, with dimension columns for dashboards."""
    return Reporting.of_folder(spark, data_dir).customer_value_report


def customer_clv_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's paid retention status and margin at their first twelve monthly anniversaries."""
    return Reporting.of_folder(spark, data_dir).customer_clv_checkpoints.drop(*SEGMENTS)


def paid_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each paid cohort's retention rate at each monthly anniversary, by first plan and segment."""
    return Reporting.of_folder(spark, data_dir).paid_cohort_retention


def paid_clv_monthly_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return survival, margin and expected contribution per tenure month, by first plan with and without channel."""
    return Reporting.of_folder(spark, data_dir).paid_clv_monthly_components


def expected_12m_paid_clv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return expected 12-month CLV per new paying customer by first plan and channel, given a sufficient sample."""
    return Reporting.of_folder(spark, data_dir).expected_12m_paid_clv


def payment_recovery_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return billing episodes that have a failed charge, with their recovery status and time."""
    return Reporting.of_folder(spark, data_dir, stored=()).payment_recovery_episodes


def payment_recovery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize failed billing episodes and their seven-day recovery by month, plan, charge type and segment."""
    return Reporting.of_folder(spark, data_dir, stored=()).payment_recovery_report


def assignment_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each experiment assignment with its linked customer and 30-day conversion flag."""
    return Reporting.of_folder(spark, data_dir).conversions.drop(
        "primary_conversion_event", "registered_at"
    )


def campaign_assignment_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each assignment's conversion outcome and its customer's 90-day revenue, cost and contribution."""
    return Reporting.of_folder(spark, data_dir).campaign_assignment_outcomes.drop(
        "conversion_timestamp", *WINDOW_COLUMNS
    )


def campaign_daily_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return corrected daily delivery, spend and unit costs per campaign, flagging missing metrics."""
    return Reporting.of_folder(spark, data_dir).campaign_daily_performance


def campaign_experiment_arms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exposure, mature conversions, 90-day value and finality per experiment arm (intent-to-treat)."""
    arms = Reporting.of_folder(spark, data_dir).campaign_experiment_arms
    return arms.drop("channel", "objective", "primary_conversion_event")


def campaign_incremental_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare treatment with holdout per campaign and quarter: lift, incremental customers, cost, ROAS and ROI."""
    performance = Reporting.of_folder(spark, data_dir).campaign_incremental_performance
    return performance.drop(
        *CAMPAIGN_ATTRIBUTES,
        "measurement_window_start",
        "measurement_window_end_exclusive",
        "imputed_amount_events_90d",
        *(f"{arm}_{name}" for arm in ARMS for name in VALUE_COMPONENTS),
    )


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize data quality issues by source table, issue code and whether the record was loaded into the model."""
    return Reporting.of_folder(spark, data_dir).data_quality_report


def report_grain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every helper dataset and report is unique at its declared grain."""
    return reconcile.audit_grains(
        Reporting.of_folder(spark, data_dir, stored=["periods", *HELPER_GRAINS])
    )


def report_helper_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each report's additive totals with its detail dataset to detect dropped or duplicated rows."""
    return reconcile.reconcile_details(
        Reporting.of_folder(
            spark, data_dir, stored=["periods", *reconcile.DETAIL_DATASETS]
        )
    )


def signup_to_paid_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each signup cohort's cumulative paid conversion rate at each monthly anniversary."""
    return build_signup_funnel(
        *Reporting.of_folder(spark, data_dir, stored=()).several(
            "customers", "periods", "cutoff"
        )
    )


def conversion_horizon_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count conversions before assignment, within 30 days and after 30 days, using the published outcomes."""
    name = "campaign_assignment_outcomes"
    store = TableStore(spark, scratch_path(spark, "reporting"))
    with store.latest().draft() as draft:
        draft.replace(name, Reporting.of_folder(spark, data_dir)[name])
        return compute_conversion_horizon(draft.commit()[name])


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile staged payments with revenue and billing episodes, giving the reason for each exclusion."""
    reporting = Reporting.of_folder(spark, data_dir, stored=["payments"])
    return payments.reconcile_payments(
        reporting.model.tables[PAYMENTS.staging_name], reporting.payments
    )


def billing_cycle_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify monthly billing cycles as unbilled, unpaid, paid once or charged multiple times."""
    reporting = Reporting.of_folder(spark, data_dir)
    periods, cutoff = reporting.several("periods", "cutoff")
    attempts = deduplicate_deliveries(
        cast_deliveries(reporting.model.tables[PAYMENTS.staging_name], PAYMENTS),
        PAYMENTS,
    )
    return payments.audit_billing_cycles(periods, attempts, cutoff)


def report_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how incremental loads restated months that were marked complete after the historical load."""
    folder = Folder(spark, data_dir)
    models = (StagedModel(spark, filter_historical(folder)), StagedModel(spark, folder))
    snapshots = [Reporting(model, stored=["periods"]) for model in models]
    run_concurrently(
        spark,
        *(partial(snapshot.several, *RESTATEMENT_METRICS) for snapshot in snapshots),
    )
    return find_restatements(*snapshots)
