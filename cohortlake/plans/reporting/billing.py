"""Billing episodes: an initial charge or renewal together with the retries that follow it."""

from pyspark.sql import DataFrame

from cohortlake.catalog import SEGMENTS
from cohortlake.functions.amounts import safe_divide
from cohortlake.functions.calendar import hours_between, truncate_to_month
from cohortlake.functions.expressions import first_matching_name, aliased_columns
from cohortlake.operators.bloom import flag_bloom_matches
from cohortlake.operators.joins import lookup_join
from cohortlake.operators.ordered import nearest_non_null, running_sum, with_preceding
from cohortlake.operators.ranking import first_per_key
from cohortlake.operators.sizing import is_plain_scan
from cohortlake.plans.reporting.value import IS_CHARGE

RECOVERY_DAYS = 7

_ATTEMPT_ORDER = (
    "attempted_at IS NULL",
    "attempted_at",
    "attempt_number IS NULL",
    "attempt_number",
    "payment_id",
)


def number_attempts(payments: DataFrame, *extra_columns: str) -> DataFrame:
    """Assign each charge attempt a ``billing_episode_number`` within its period (0 before the first episode)."""
    attempts = payments.filter(
        f"{IS_CHARGE} AND subscription_period_id IS NOT NULL"
    ).selectExpr(
        "subscription_period_id",
        "payment_id",
        "payment_timestamp AS attempted_at",
        "attempt_number",
        "payment_type != 'retry' AS starts",
        "payment_type = 'initial' AS is_initial",
        "payment_status <=> 'failed' AS failed",
        "payment_status <=> 'succeeded' AS succeeded",
        *extra_columns,
    )
    # An episode's first attempt resets has_failed and last_success, so retries don't see an earlier episode's state.
    sequenced = with_preceding(
        attempts,
        "subscription_period_id",
        _ATTEMPT_ORDER,
        earlier_starts=running_sum("CAST(starts AS INT)"),
        has_failed=nearest_non_null("IF(failed OR starts, failed, NULL)"),
        last_success=nearest_non_null(
            "IF(succeeded OR starts, struct(IF(succeeded, attempted_at, NULL) AS at), NULL)"
        ),
    )
    return sequenced.selectExpr(
        "*",
        "coalesce(earlier_starts, 0) + CAST(starts AS INT) AS billing_episode_number",
    )


def _aggregate_episodes(payments: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per period and episode, failed or not, with the minimum of each of ``extra_columns``."""
    # A success recovers an earlier failure, or a failure that has the same timestamp but sorts after it.
    is_recovery = "NOT starts AND (succeeded AND has_failed OR failed AND last_success.at = attempted_at)"
    return (
        number_attempts(payments, *extra_columns)
        .filter("billing_episode_number > 0")
        .groupBy("subscription_period_id", "billing_episode_number")
        .agg(
            *aliased_columns(
                **{column: f"min({column})" for column in extra_columns},
                starting_payment_type="IF(bool_or(is_initial), 'initial', 'renewal')",
                episode_started_at="min(attempted_at)",
                first_failed_at="min(IF(failed, attempted_at, NULL))",
                recovered_at=f"min(IF({is_recovery}, attempted_at, NULL))",
                failed_attempt_count="count_if(failed)",
                has_succeeded="bool_or(succeeded)",
            )
        )
    )


def find_failed_episodes(payments: DataFrame) -> DataFrame:
    """Return one row per episode with a timestamped failure, including its recovery status and time to recovery."""
    if is_plain_scan(payments):
        # Episodes never span periods, so prefilter to periods that may have a failure and avoid sorting the rest.
        failures = payments.filter("payment_status = 'failed'")
        payments = flag_bloom_matches(
            payments, failures, ["subscription_period_id"], "may_fail"
        ).filter("may_fail")
    within_recovery_window = (
        f"recovered_at <= first_failed_at + INTERVAL {RECOVERY_DAYS} DAYS"
    )
    return (
        _aggregate_episodes(payments, "customer_id", "plan_id")
        .filter("first_failed_at IS NOT NULL")
        .selectExpr(
            "concat(subscription_period_id, ':', billing_episode_number) AS payment_episode_id",
            "* EXCEPT (has_succeeded)",
            f"{hours_between('first_failed_at', 'recovered_at')} AS recovery_hours",
            f"coalesce({within_recovery_window}, false) AS recovered_within_7_days",
        )
    )


def billing_status(payments: DataFrame) -> DataFrame:
    """Return the latest billing episode of each period with its status: recovered, failing, paid or unknown."""
    status = first_matching_name(
        {
            "recovered": "recovered_at IS NOT NULL",
            "failing": "first_failed_at IS NOT NULL",
            "paid": "has_succeeded",
            "unknown": "true",
        }
    )
    return first_per_key(
        _aggregate_episodes(payments),
        ["subscription_period_id"],
        "billing_episode_number DESC",
    ).selectExpr(
        "subscription_period_id",
        "billing_episode_number",
        "episode_started_at",
        "failed_attempt_count",
        "first_failed_at",
        "recovered_at",
        f"{status} AS billing_status",
    )


def build_recovery_report(
    failed_episodes: DataFrame, customers: DataFrame
) -> DataFrame:
    """Aggregate failed episodes and recoveries within ``RECOVERY_DAYS`` by month, plan, charge type and segment."""
    return (
        lookup_join(
            failed_episodes.filter("customer_id IS NOT NULL"), customers, "customer_id"
        )
        .groupBy(
            *aliased_columns(failure_month=truncate_to_month("first_failed_at")),
            "plan_id",
            "starting_payment_type",
            *SEGMENTS,
        )
        .agg(
            *aliased_columns(
                failed_billing_episodes="count(*)",
                recovered_episodes="count_if(recovered_within_7_days)",
                failed_payment_attempts="sum(failed_attempt_count)",
                average_recovery_hours="avg(IF(recovered_within_7_days, recovery_hours, NULL))",
                payment_recovery_rate=safe_divide(
                    "count_if(recovered_within_7_days)", "count(*)"
                ),
            )
        )
    )
