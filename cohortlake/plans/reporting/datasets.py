"""How the helper datasets and reports are built from each other."""

from collections.abc import Callable, Collection
from functools import partial, wraps
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cohortlake.catalog import (
    CAMPAIGN_DAILY,
    CAMPAIGNS,
    CUSTOMERS,
    DELIVERY_METRICS,
    SEGMENTS,
)
from cohortlake.concurrency import map_concurrently
from cohortlake.functions.expressions import aliased_columns
from cohortlake.plans.model.tables import Model, StagedModel
from cohortlake.plans.reporting import (
    billing,
    campaigns,
    lifecycle,
    outcomes,
    retention,
    value,
)
from cohortlake.plans.reporting.cutoff import Cutoff, find_cutoff
from cohortlake.plans.reporting.periods import get_priced_payments, get_priced_periods
from cohortlake.sources.folder import LazyTables
from cohortlake.sources.scratch import materialize

# The published datasets, each with the columns that identify one of its rows.
HELPER_GRAINS = {
    "reporting_cutoff": (),
    "customer_paid_cohort": ("customer_id",),
    "customer_monthly_state": ("customer_id", "month_start"),
    "customer_monthly_contribution": ("customer_id", "month_start"),
    "customer_clv_checkpoints": ("customer_id", "month_number"),
    "payment_recovery_episodes": ("payment_episode_id",),
    "campaign_assignment_outcomes": ("assignment_id",),
}
REPORT_GRAINS = {
    "new_paid_customers_monthly": (
        "month_start",
        "initial_acquisition_channel",
        "first_campaign_id",
        "initial_paid_plan_id",
    ),
    "monthly_paid_movement": (
        "month_start",
        "opening_plan_id",
        "paid_cohort_month",
        *SEGMENTS,
    ),
    "paid_cohort_retention": (
        "paid_cohort_month",
        "month_number",
        "initial_paid_plan_id",
        *SEGMENTS,
    ),
    "payment_recovery_report": (
        "failure_month",
        "plan_id",
        "starting_payment_type",
        *SEGMENTS,
    ),
    "customer_value_report": ("customer_id", "month_start"),
    "paid_clv_monthly_components": (
        "segment_level",
        "initial_paid_plan_id",
        "initial_acquisition_channel",
        "month_number",
    ),
    "expected_12m_paid_clv": (
        "segment_level",
        "initial_paid_plan_id",
        "initial_acquisition_channel",
    ),
    "campaign_daily_performance": ("metric_date", "campaign_id"),
    "campaign_experiment_arms": (
        "campaign_id",
        "measurement_window_id",
        "assignment_arm",
    ),
    "campaign_incremental_performance": ("campaign_id", "measurement_window_id"),
    "data_quality_report": ("source_table", "issue_code", "is_selected_delivery"),
}
GRAINS = HELPER_GRAINS | REPORT_GRAINS


def dataset(build: Callable[["Reporting"], Any]) -> property:
    """A property that is built once, even if several threads ask for it at the same time."""
    name = build.__name__

    @wraps(build)
    def get(reporting: "Reporting") -> Any:
        with reporting._locks.setdefault(name, Lock()):
            if name not in reporting._built:
                reporting._built[name] = reporting._keep(name, build(reporting))
        return reporting._built[name]

    return property(get)


class Reporting(LazyTables):
    """The helper datasets and reports over one model, by name or as attributes, each built on first use.

    A dataset is normally a lazy plan. Those named in ``stored`` are written to a scratch table, and if there
    is a ``publish``, it writes every helper and report. What is built from them then reads a table instead
    of repeating the work.
    """

    def __init__(
        self,
        model: Model,
        stored: Collection[str] = (),
        publish: Callable[[str, DataFrame], DataFrame] | None = None,
    ):
        super().__init__(GRAINS, partial(getattr, self))
        if unknown := [name for name in stored if not hasattr(Reporting, name)]:
            raise ValueError(f"There are no such datasets: {unknown}.")
        self.model = model
        self.spark = model.spark
        self._stored = stored
        self._publish = publish
        self._built: dict[str, Any] = {}
        self._locks: dict[str, Lock] = {}

    @classmethod
    def of_folder(
        cls, spark: SparkSession, data_dir: str, stored: Collection[str] = ("periods",)
    ) -> "Reporting":
        """Reports straight from staging. Most of them read the periods more than once."""
        return cls(StagedModel.of_folder(spark, data_dir), stored)

    def several(self, *names: str) -> list[Any]:
        """Datasets by name, built side by side."""
        return list(
            map_concurrently(self.spark, names, partial(getattr, self)).values()
        )

    def _keep(self, name: str, built: Any) -> Any:
        if self._publish and name in GRAINS:
            return self._publish(name, built)
        return materialize(built, name) if name in self._stored else built

    @dataset
    def cutoff(self) -> Cutoff:
        return find_cutoff(self.model)

    @dataset
    def customers(self) -> DataFrame:
        return self.model.rows(CUSTOMERS, "customer_id", "signup_timestamp", *SEGMENTS)

    @dataset
    def periods(self) -> DataFrame:
        return get_priced_periods(self.model)

    @dataset
    def payments(self) -> DataFrame:
        return get_priced_payments(self.model, self.periods)

    @dataset
    def successions(self) -> DataFrame:
        return lifecycle.successions(self.periods)

    @dataset
    def reactivations(self) -> DataFrame:
        return lifecycle.reactivations(self.successions)

    @dataset
    def assignments(self) -> DataFrame:
        return materialize(outcomes.link_assignments(self.model), "assignments")

    @dataset
    def conversions(self) -> DataFrame:
        return outcomes.conversions(*self.several("assignments", "periods", "cutoff"))

    @dataset
    def campaigns(self) -> DataFrame:
        return self.model.rows(CAMPAIGNS)

    @dataset
    def campaign_days(self) -> DataFrame:
        return self.model.rows(CAMPAIGN_DAILY, *CAMPAIGN_DAILY.key, *DELIVERY_METRICS)

    @dataset
    def issues(self) -> DataFrame:
        return self.model.issues()

    @dataset
    def reporting_cutoff(self) -> DataFrame:
        return self.cutoff.as_frame(self.spark)

    @dataset
    def customer_paid_cohort(self) -> DataFrame:
        return lifecycle.build_paid_cohort(*self.several("periods", "customers"))

    @dataset
    def customer_monthly_state(self) -> DataFrame:
        return lifecycle.build_monthly_state(
            *self.several("customer_paid_cohort", "periods", "reactivations", "cutoff")
        )

    @dataset
    def customer_monthly_contribution(self) -> DataFrame:
        return value.compute_monthly_contribution(
            *self.several("payments", "periods", "cutoff")
        )

    @dataset
    def customer_clv_checkpoints(self) -> DataFrame:
        return retention.build_checkpoints(
            *self.several("customer_paid_cohort", "periods", "cutoff")
        )

    @dataset
    def payment_recovery_episodes(self) -> DataFrame:
        return billing.find_failed_episodes(self.payments)

    @dataset
    def campaign_assignment_outcomes(self) -> DataFrame:
        return outcomes.compute_assignment_outcomes(
            *self.several("assignments", "payments", "periods", "cutoff")
        )

    @dataset
    def new_paid_customers_monthly(self) -> DataFrame:
        return lifecycle.new_paid_customers(self.customer_paid_cohort)

    @dataset
    def monthly_paid_movement(self) -> DataFrame:
        return lifecycle.compute_paid_movement(self.customer_monthly_state)

    @dataset
    def paid_cohort_retention(self) -> DataFrame:
        return retention.compute_cohort_retention(self.customer_clv_checkpoints)

    @dataset
    def payment_recovery_report(self) -> DataFrame:
        return billing.build_recovery_report(
            *self.several("payment_recovery_episodes", "customers")
        )

    @dataset
    def customer_value_report(self) -> DataFrame:
        return value.build_customer_value(
            *self.several("customer_monthly_contribution", "customers")
        )

    @dataset
    def paid_clv_monthly_components(self) -> DataFrame:
        return retention.compute_clv_components(self.customer_clv_checkpoints)

    @dataset
    def expected_12m_paid_clv(self) -> DataFrame:
        return retention.compute_expected_clv(self.customer_clv_checkpoints)

    @dataset
    def campaign_daily_performance(self) -> DataFrame:
        return campaigns.compute_daily_performance(
            *self.several("campaign_days", "campaigns", "cutoff")
        )

    @dataset
    def campaign_experiment_arms(self) -> DataFrame:
        return campaigns.aggregate_experiment_arms(
            *self.several("campaign_assignment_outcomes", "campaigns", "cutoff")
        )

    @dataset
    def campaign_incremental_performance(self) -> DataFrame:
        return campaigns.compute_incremental_performance(
            *self.several("campaign_experiment_arms", "campaign_days")
        )

    @dataset
    def data_quality_report(self) -> DataFrame:
        return self.issues.groupBy(*REPORT_GRAINS["data_quality_report"]).agg(
            *aliased_columns(
                issue_records="count(*)",
                impacted_raw_rows="count(DISTINCT raw_row_id)",
                first_detected_at="min(detected_at)",
                last_detected_at="max(detected_at)",
            )
        )
