"""Audits of the assumptions behind the metrics: consistent subscription histories, valid experiments, list prices."""

from pyspark.sql import DataFrame

from cohortlake.catalog import (
    ASSIGNMENTS,
    CAMPAIGNS,
    PAYMENTS,
    PERIODS,
    UNKNOWN_CAMPAIGN_ID,
)
from cohortlake.functions.amounts import safe_divide, total, sum_money
from cohortlake.functions.expressions import all_matching_names, aliased_columns
from cohortlake.operators.joins import lookup_join, union_by_name
from cohortlake.operators.ordered import running_max, with_preceding
from cohortlake.plans.model.tables import Model
from cohortlake.plans.reporting.periods import get_plan_terms
from cohortlake.plans.reporting.value import LIST_AMOUNT
from cohortlake.sources.scratch import materialize


def find_history_issues(model: Model) -> DataFrame:
    """Return one row per period and finding: end before start, overlap with an earlier period, or no successor."""
    start = "period_start_timestamp"
    end = "period_end_timestamp"
    periods = materialize(
        model.rows(
            PERIODS, "subscription_period_id", "customer_id", start, end, "end_reason"
        ).filter(f"customer_id IS NOT NULL AND {start} IS NOT NULL"),
        "periods",
    )
    # A period starts inside an earlier one if and only if the maximum end of all earlier periods is after its start.
    with_max_prior_end = with_preceding(
        periods,
        "customer_id",
        [start, "subscription_period_id"],
        reach=running_max(f"struct({end} IS NULL AS is_endless, {end} AS until)"),
    )
    start_counts = (
        periods.groupBy("customer_id", start)
        .agg(*aliased_columns(starting_then="count(*)"))
        .withColumnRenamed(start, end)
    )
    findings = all_matching_names(
        {
            "ends_before_start": f"{end} < {start}",
            "overlap": f"({end} IS NULL OR {end} > {start}) AND (reach.is_endless OR reach.until > {start})",
            "no_successor": f"end_reason != 'cancellation' AND coalesce(starting_then, 0) = IF({start} = {end}, 1, 0)",
        }
    )
    return lookup_join(with_max_prior_end, start_counts, "customer_id", end).selectExpr(
        "subscription_period_id",
        f"explode({findings}) AS finding",
        "customer_id",
        start,
        end,
    )


def check_experiment_integrity(model: Model) -> DataFrame:
    """Report duplicate, cross-arm and cross-experiment assignments and the treatment share per campaign and window."""
    experiment_key = ("campaign_id", "measurement_window_id")
    campaigns = model.rows(
        CAMPAIGNS, "campaign_id", "objective", "default_treatment_share"
    )
    assignments = model.rows(
        ASSIGNMENTS,
        *experiment_key,
        "prospect_key",
        "assignment_arm",
        "objective",
        "default_treatment_share",
        campaign_id=campaigns,
    )
    participants = materialize(
        assignments.filter(
            f"campaign_id != {UNKNOWN_CAMPAIGN_ID} AND measurement_window_id IS NOT NULL"
        )
        .groupBy(
            *experiment_key, "objective", "default_treatment_share", "prospect_key"
        )
        .agg(
            *aliased_columns(
                draws="count(*)",
                treated="count_if(assignment_arm = 'treatment')",
                held_out="count_if(assignment_arm = 'holdout')",
            )
        ),
        "members",
    )
    # Subtracting the prospects that appear in only one experiment avoids a self-join to find the shared ones.
    is_prospect = "objective = 'acquisition' AND prospect_key IS NOT NULL"
    exclusivity_flags = (
        participants.filter(is_prospect)
        .groupBy("measurement_window_id", "prospect_key")
        .agg(
            *aliased_columns(
                campaign_id="min(campaign_id)", is_exclusive="count(*) = 1"
            )
        )
        .drop("prospect_key")
    )
    return (
        union_by_name([participants, exclusivity_flags])
        .groupBy(*experiment_key)
        .agg(
            *aliased_columns(
                assignments="sum(draws)",
                assignments_without_prospect=total(
                    "IF(prospect_key IS NULL, draws, 0)"
                ),
                people="count(prospect_key)",
                repeated_people="count(IF(draws > 1, prospect_key, NULL))",
                cross_arm_people="count(IF(treated > 0 AND held_out > 0, prospect_key, NULL))",
                people_in_other_acquisition=f"count_if({is_prospect}) - count_if(is_exclusive)",
                treatment_share=safe_divide("sum(treated)", "sum(treated + held_out)"),
                planned_treatment_share="max(default_treatment_share)",
            )
        )
    )


def check_price_conformity(model: Model) -> DataFrame:
    """Compare succeeded payments with list prices and sum reported and imputed amounts per plan and payment type."""
    periods = model.rows(
        PERIODS,
        "subscription_period_id",
        "plan_id",
        "monthly_price",
        plan_id=get_plan_terms(model),
    )
    payments = model.rows(
        PAYMENTS,
        "subscription_period_id",
        "amount",
        "payment_type",
        "payment_status",
        "plan_id",
        "monthly_price",
        subscription_period_id=periods,
    )
    return (
        payments.filter("payment_status = 'succeeded'")
        .selectExpr("*", f"{LIST_AMOUNT} AS list_amount")
        .groupBy("plan_id", "payment_type")
        .agg(
            *aliased_columns(
                succeeded_events="count(*)",
                missing_amount_events="count_if(amount IS NULL)",
                at_list_events="count_if(amount = list_amount)",
                off_list_events="count_if(amount != list_amount)",
                unpriced_events="count_if(amount IS NOT NULL AND list_amount IS NULL)",
                reported_amount=sum_money("amount"),
                imputed_amount=sum_money("IF(amount IS NULL, list_amount, NULL)"),
            )
        )
    )
