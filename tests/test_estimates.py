"""Tests that validate estimates against exact results and models against held-out outcomes."""

from datetime import date
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from cohortlake.plans.estimates import queries
from cohortlake.plans.estimates.bootstrap import (
    MINIMUM_NON_ZERO,
    VALUES_PER_SHARD,
    bootstrap_contribution_intervals,
)
from cohortlake.plans.estimates.regression import fit
from cohortlake.plans.reporting.cutoff import Cutoff
from cohortlake.sources.folder import create_local_df
from tests.comparison import rows_of, run_sql

MODELS = (
    queries.churn_propensity_model,
    queries.conversion_uplift_model,
    queries.lifetime_value_model,
)
OUTCOMES_SCHEMA = (
    "campaign_id INT, measurement_window_id STRING, assignment_arm STRING, is_value_outcome_mature BOOLEAN, "
    "realized_contribution_90d DECIMAL(20, 2)"
)


@pytest.fixture(params=["sample", "messy", "empty"])
def data_dir(request, sample_dirs, messy_dir, empty_dir):
    return {"sample": sample_dirs[0.1], "messy": messy_dir, "empty": empty_dir}[
        request.param
    ]


def compute_auc(scores: pd.Series, labels: pd.Series) -> float:
    """Return the ROC AUC: the probability that a positive scores above a negative, counting ties as half."""
    n_positive = labels.sum()
    return (
        (scores.rank()[labels].sum() - n_positive * (n_positive + 1) / 2)
        / n_positive
        / (~labels).sum()
    )


def bootstrap_bounds(treatment, holdout):
    rng = np.random.default_rng(0)

    def resample_means(arm):
        values, counts = np.unique(arm, return_counts=True)
        return rng.multinomial(len(arm), counts / len(arm), 5000) @ values / len(arm)

    return np.percentile(
        resample_means(treatment) - resample_means(holdout), [2.5, 97.5]
    )


def test_approx_reach_is_within_five_percent_of_exact(spark, data_dir):
    exact = {
        tuple(row.values())[:4]: tuple(row.values())[4:]
        for row in run_sql("exact_campaign_reach", data_dir).to_pylist()
    }
    estimated = {
        row[:4]: row[4:]
        for row in rows_of(queries.approx_campaign_reach(spark, data_dir))
    }
    assert estimated.keys() == exact.keys()
    for group, counts in exact.items():
        assert estimated[group] == pytest.approx(counts, rel=0.05)


def test_intervals_match_reference_bootstrap(spark, data_dir):
    arms = {
        row["campaign_id"]: (row["treatment"] or [], row["holdout"] or [])
        for row in run_sql("final_arm_contributions", data_dir).to_pylist()
    }
    actual = rows_of(queries.bootstrap_incremental_value(spark, data_dir))
    assert [row[0] for row in actual] == sorted(arms)
    for campaign_id, n_treatment, n_holdout, lift, std_error, *bounds in actual:
        treatment, holdout = arms[campaign_id]
        assert (n_treatment, n_holdout) == (len(treatment), len(holdout))
        if treatment and holdout:
            assert lift == pytest.approx(np.mean(treatment) - np.mean(holdout))
            assert std_error == pytest.approx(
                np.sqrt(np.var(treatment) / n_treatment + np.var(holdout) / n_holdout)
            )
        else:
            assert lift is std_error is None
        if min(map(np.count_nonzero, arms[campaign_id])) >= MINIMUM_NON_ZERO:
            assert bounds == pytest.approx(
                bootstrap_bounds(treatment, holdout), abs=std_error / 2
            )
        else:
            assert bounds == [None, None]


def test_multi_shard_intervals_are_independent_of_row_order(spark):
    rng = np.random.default_rng(1)
    cents = {
        "treatment": rng.lognormal(9, 1, 3 * VALUES_PER_SHARD).astype(int),
        "holdout": [0] * 500 + [-7] * 30,
    }
    rows = [
        (1, "2024_Q1", arm, True, Decimal(int(value)) / 100)
        for arm, values in cents.items()
        for value in values
    ]
    cutoff = Cutoff(date(2025, 1, 1))
    [(*_, std_error, lower, upper)] = actual = rows_of(
        bootstrap_contribution_intervals(
            create_local_df(spark, rows, OUTCOMES_SCHEMA), cutoff
        )
    )
    assert actual == rows_of(
        bootstrap_contribution_intervals(
            create_local_df(spark, rows[::-1], OUTCOMES_SCHEMA).repartition(3), cutoff
        )
    )
    assert [lower, upper] == pytest.approx(
        bootstrap_bounds(*cents.values()) / 100, abs=std_error / 2
    )


def test_interval_dominated_by_single_outlier_is_stable(spark):
    """The outlier account is sampled at least three times in 8% of resamples, and at least four times in 1.9%."""
    arms = {"treatment": [1] * 999 + [100_000], "holdout": [1] * 30}
    rows = [
        (campaign_id, "2024_Q1", arm, True, Decimal(value))
        for campaign_id in range(1, 41)
        for arm, values in arms.items()
        for value in values
    ]
    intervals_df = bootstrap_contribution_intervals(
        create_local_df(spark, rows, OUTCOMES_SCHEMA), Cutoff(date(2025, 1, 1))
    )
    assert (
        rows_of(intervals_df, "lower_bound", "round(upper_bound, -2)")
        == [(0, 300)] * 40
    )


def test_churn_scores_meet_auc_threshold_and_are_calibrated(spark, sample_dirs):
    scored = queries.churn_propensity_model(spark, sample_dirs[0.1]).toPandas()
    states = (
        run_sql("customer_monthly_state", sample_dirs[0.1])
        .to_pandas()
        .query("is_complete_month and is_opening_paid_customer")
    )
    held_out = states[states.month_start >= sorted(set(states.month_start))[-3]]
    assert (len(scored), scored.churned.sum()) == (
        len(held_out),
        held_out.churned_opening_customer.sum(),
    )
    assert compute_auc(scored.churn_probability, scored.churned) >= 0.58
    assert scored.churn_probability.mean() == pytest.approx(
        scored.churned.mean(), rel=0.25
    )


def test_uplift_scores_meet_auc_threshold_and_match_observed_lift(spark, sample_dirs):
    scored = queries.conversion_uplift_model(spark, sample_dirs[0.1]).toPandas()
    assigned_arm_scores = scored.treatment_probability.where(
        scored.assignment_arm == "treatment", scored.holdout_probability
    )
    assert compute_auc(assigned_arm_scores, scored.converted_within_30_days) >= 0.55

    assignments = run_sql("conform_assignments", sample_dirs[0.1]).select(
        ["assignment_id", "campaign_id", "measurement_window_id"]
    )
    scored = scored.merge(assignments.to_pandas()).merge(
        run_sql("conform_campaigns", sample_dirs[0.1]).to_pandas()
    )
    assert set(scored.measurement_window_id) == {"2026_Q1", "2026_Q2"}
    large_channels = [
        rows
        for _, rows in scored.groupby("channel")
        if rows.assignment_arm.value_counts().min() >= 1000
    ]
    assert large_channels
    for rows in large_channels:
        rates = rows.groupby("assignment_arm").converted_within_30_days.mean()
        assert rows.uplift.mean() == pytest.approx(
            rates.treatment - rates.holdout, abs=0.02
        )


@pytest.mark.parametrize("model", MODELS)
def test_models_score_messy_data_reproducibly_and_handle_empty_input(
    spark, spark_with_tiny_blocks, messy_dir, empty_dir, model
):
    first_run, second_run = (
        rows_of(model(session, messy_dir))
        for session in (spark, spark_with_tiny_blocks)
    )
    assert first_run and all(np.isfinite(row[-1]) for row in first_run)
    assert [row[-1] for row in first_run] == pytest.approx(
        [row[-1] for row in second_run], abs=1e-7
    )
    assert model(spark, empty_dir).isEmpty()


def test_regression_scores_unseen_values_and_falls_back_to_mean(spark):
    examples_df = create_local_df(
        spark, [("low", 1)] * 1000 + [("high", 5)] * 1000, "kind STRING, outcome INT"
    )
    test_df = create_local_df(
        spark, [("high",), ("low",), ("new",), (None,)], "kind STRING"
    )

    def fit_and_predict(train_df):
        return [
            value
            for _, value in rows_of(
                fit(train_df, "outcome", {"kind": "kind"}, "gaussian").predict(
                    test_df, "value"
                )
            )
        ]

    assert fit_and_predict(examples_df) == pytest.approx([5, 1, 3, 3], abs=0.05)
    assert fit_and_predict(examples_df.where("kind = 'low'")) == [1.0] * 4


@pytest.mark.parametrize("family", ["gaussian", "binomial"])
def test_high_cardinality_predictor_gets_one_coefficient_per_value(spark, family):
    examples_df = spark.range(50_000).selectExpr(
        "id % 5000 AS kind", "id % 2 AS outcome"
    )
    predictions_df = fit(examples_df, "outcome", {"kind": "kind"}, family).predict(
        examples_df.where("id < 5000"), "value"
    )
    assert rows_of(predictions_df, "count_if(abs(value - outcome) < 0.4)") == [(5_000,)]
