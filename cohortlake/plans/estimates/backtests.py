"""Backtests of predictive models, each trained on earlier periods and scored on the latest ones.

Features use only data available at prediction time, so the scores reflect how the model would have
performed in production.
"""

from pyspark.sql import DataFrame

from cohortlake.functions.amounts import sum_money
from cohortlake.functions.calendar import days_between, truncate_to_month
from cohortlake.functions.expressions import aliased_columns, quoted
from cohortlake.operators.joins import lookup_join
from cohortlake.plans.estimates.regression import fit
from cohortlake.plans.reporting.campaigns import ARMS
from cohortlake.plans.reporting.cutoff import Cutoff
from cohortlake.plans.reporting.outcomes import CONVERSION_DAYS, window_is_final
from cohortlake.sources.scratch import materialize

HELD_OUT_MONTHS = 3
HELD_OUT_WINDOWS = 2

_CUSTOMER_PREDICTORS = {
    "channel": "initial_acquisition_channel",
    "experience": "experience_level",
}


def _log2_bucket(days: str) -> str:
    """Return SQL that buckets a duration on a log2 scale. Non-positive durations yield null."""
    return f"IF({days} > 0, floor(log2({days} + 1)), NULL)"


def _train_test_split(
    examples: DataFrame, period_column: str, num_test_periods: int
) -> tuple[DataFrame, DataFrame]:
    """Split examples into train and test sets, holding out the latest ``num_test_periods`` periods."""
    test_periods = (
        examples.select(period_column)
        .distinct()
        .orderBy(period_column, ascending=False)
        .limit(num_test_periods)
        .collect()
    )
    is_test = (
        f"{period_column} IN ({quoted(str(value) for (value,) in test_periods)})"
        if test_periods
        else "false"
    )
    return examples.filter(f"NOT {is_test}"), examples.filter(is_test)


def predict_churn_propensity(
    monthly_state: DataFrame, payments: DataFrame, cutoff: Cutoff
) -> DataFrame:
    """Predict churn probability in each of the last three complete months for customers paying at month start."""
    failed_payments = (
        payments.filter("payment_status = 'failed'")
        .groupBy(
            "customer_id",
            *aliased_columns(
                month_start=f"add_months({truncate_to_month('payment_timestamp')}, 1)"
            ),
        )
        .agg(*aliased_columns(failures_last_month="count(*)"))
    )
    history_window = "OVER (PARTITION BY customer_id ORDER BY month_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    examples = materialize(
        monthly_state.selectExpr(
            "*",
            f"count_if(churned_opening_customer) {history_window} AS earlier_churns",
        )
        .filter("is_complete_month AND is_opening_paid_customer")
        .drop("opening_subscription_period_id")
        .join(failed_payments, ["customer_id", "month_start"], "left"),
        "examples",
    )
    predictors = _CUSTOMER_PREDICTORS | {
        "plan": "opening_plan_id",
        "tenure": "paid_tenure_band",
        "failures": "least(coalesce(failures_last_month, 0), 3)",
        "churned_before": "earlier_churns > 0",
    }
    is_train = cutoff.completes(f"add_months(month_start, {HELD_OUT_MONTHS})")
    model = fit(
        examples.filter(is_train),
        "int(churned_opening_customer)",
        predictors,
        "binomial",
    )
    return model.predict(
        examples.filter(f"NOT {is_train}"), "churn_probability"
    ).selectExpr(
        "customer_id",
        "month_start",
        "churned_opening_customer AS churned",
        "churn_probability",
    )


def predict_conversion_uplift(
    conversions: DataFrame, campaigns: DataFrame, cutoff: Cutoff
) -> DataFrame:
    """Predict conversion probability under each arm for assignments in the last two finalized quarters."""
    mature_outcomes = conversions.filter(
        f"is_conversion_outcome_mature AND assignment_arm IS NOT NULL AND {window_is_final(CONVERSION_DAYS, cutoff)} "
        "AND primary_conversion_event IN ('registration', 'first_paid_start')"
    )
    # Avoid target leakage: a registration at or after assignment is the outcome, so it is encoded as no registration.
    examples = materialize(
        lookup_join(
            mature_outcomes, campaigns.select("campaign_id", "channel"), "campaign_id"
        ).selectExpr(
            "assignment_id",
            "assignment_arm",
            "measurement_window_id",
            "converted_within_30_days",
            "channel",
            "primary_conversion_event AS event",
            f"{_log2_bucket(days_between('registered_at', 'assigned_at'))} AS registered_for",
        ),
        "examples",
    )
    predictors = {
        "arm": "arm",
        "event": "event",
        "channel": "channel",
        "arm_and_channel": "concat_ws('/', arm, channel)",
        "event_and_history": "concat_ws('/', event, string(registered_for))",
    }
    train_df, test_df = _train_test_split(
        examples, "measurement_window_id", HELD_OUT_WINDOWS
    )
    model = fit(
        train_df.selectExpr("*", "assignment_arm AS arm"),
        "int(converted_within_30_days)",
        predictors,
        "binomial",
    )
    for arm in ARMS:
        test_df = model.predict(
            test_df.selectExpr("*", f"'{arm}' AS arm"), f"{arm}_probability"
        ).drop("arm")
    return test_df.selectExpr(
        "assignment_id",
        "assignment_arm",
        "converted_within_30_days",
        "treatment_probability",
        "holdout_probability",
        "treatment_probability - holdout_probability AS uplift",
    )


def predict_lifetime_value(
    cohort: DataFrame, contribution: DataFrame, cutoff: Cutoff
) -> DataFrame:
    """Return actual and predicted first-year contribution for the last three cohorts with a complete first year."""
    predictors = _CUSTOMER_PREDICTORS | {
        "plan": "initial_paid_plan_id",
        "plan_and_experience": "concat_ws('/', string(initial_paid_plan_id), experience_level)",
    }
    customer_columns = (
        "customer_id",
        "paid_cohort_month",
        "initial_paid_plan_id",
        *_CUSTOMER_PREDICTORS.values(),
    )
    in_first_year = (
        "month_start BETWEEN paid_cohort_month AND add_months(paid_cohort_month, 11)"
    )
    examples = materialize(
        cohort.filter(cutoff.completes("add_months(paid_cohort_month, 11)"))
        .join(contribution.hint("merge"), "customer_id", "left")
        .groupBy(*customer_columns)
        .agg(
            *aliased_columns(
                first_year_contribution=sum_money(
                    f"IF({in_first_year}, realized_contribution, NULL)"
                )
            )
        ),
        "examples",
    )
    train_df, test_df = _train_test_split(
        examples, "paid_cohort_month", HELD_OUT_MONTHS
    )

    # Winsorize training labels at the 1st and 99th percentiles, since one group account can dominate a segment.
    # Rounding labels to 1% steps first limits the exact percentile to a few thousand distinct values.
    rounded_label = "sign(first_year_contribution) * expm1(round(log1p(abs(first_year_contribution)), 2))"
    ((bounds,),) = train_df.selectExpr(
        f"percentile({rounded_label}, array(0.01, 0.99))"
    ).collect()
    lower, upper = (round(bound) for bound in bounds or (0, 0))
    model = fit(
        train_df,
        f"least(greatest(first_year_contribution, {lower - 1}), {upper + 1})",
        predictors,
        "gaussian",
    )
    return model.predict(test_df, "predicted_contribution").select(
        "customer_id",
        "paid_cohort_month",
        "first_year_contribution",
        "predicted_contribution",
    )
