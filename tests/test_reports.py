"""Boundary tests for report metrics, with hand-calculated expected values."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from cohortlake.plans.estimates.migration import forecast_plan_migration
from cohortlake.plans.estimates.significance import compute_lift_confidence
from cohortlake.plans.reporting import lifecycle, value
from cohortlake.plans.reporting.campaigns import compute_conversion_horizon
from cohortlake.plans.reporting.funnel import build_signup_funnel
from cohortlake.plans.reporting.periods import get_plan_terms
from cohortlake.plans.reporting.restatements import find_restatements
from cohortlake.plans.reporting.revenue import build_recurring_revenue_bridge
from tests.business import (
    BASIC,
    FREE,
    PREMIUM,
    UNPRICED,
    make_assignment,
    make_campaign_day,
    make_payment,
    make_period,
)
from tests.comparison import rows_of


def test_period_ending_on_month_boundary_sets_closing_plan_but_not_next_opening_plan(
    business,
):
    periods = [
        make_period(1, BASIC, "2024-01-01", "2024-02-10", "upgrade"),
        make_period(1, PREMIUM, "2024-02-10", "2024-03-01"),
        make_period(1, BASIC, "2024-03-20", "2024-04-20"),
    ]
    monthly_states = rows_of(
        business(periods).customer_monthly_state,
        "month(month_start)",
        "opening_plan_id",
        "closing_plan_id",
        "churned_opening_customer",
        "upgrade_events",
        "reactivation_events",
        "is_complete_month",
        "paid_tenure_band",
    )
    assert monthly_states == [
        (1, BASIC, BASIC, False, 0, 0, True, "0-2 months"),
        (2, BASIC, PREMIUM, False, 1, 0, True, "0-2 months"),
        (3, None, BASIC, False, 0, 1, True, "0-2 months"),
        (4, BASIC, BASIC, True, 0, 0, False, "3-5 months"),
    ]


def test_reactivation_requires_gap_after_cancellation(business):
    reporting = business(
        [
            *(
                make_period(1, BASIC, "2024-01-01", "2024-01-15"),
                make_period(1, BASIC, "2024-01-15"),
            ),
            *(
                make_period(2, FREE, "2024-01-01", "2024-02-01"),
                make_period(2, BASIC, "2024-03-02 12:00:00"),
            ),
            *(
                make_period(3, BASIC, "2024-01-01", "2024-01-15"),
                make_period(3, FREE, "2024-02-20"),
            ),
            *(
                make_period(4, BASIC, "2024-01-01", "2024-03-05"),
                make_period(4, BASIC, "2024-03-06"),
            ),
        ]
    )
    assert rows_of(reporting.reactivations, "customer_id", "gap_days") == [
        (2, 30.5),
        (4, 1.0),
    ]
    rates_df = lifecycle.compute_reactivation_rate(
        reporting.successions, reporting.cutoff
    )
    assert rows_of(rates_df) == [
        (date(2024, 2, 1), True, 2, 0, 0, 0.0),
        (date(2024, 3, 1), True, 1, 2, 1, 2.0),
    ]


def test_clv_checkpoints_are_anchored_to_first_start_and_mature_at_cutoff(business):
    checkpoints_df = business(
        [make_period(1, BASIC, "2024-01-31", "2024-03-31")], through="2024-03-30"
    ).customer_clv_checkpoints
    assert rows_of(
        checkpoints_df,
        "checkpoint_timestamp",
        "is_checkpoint_mature",
        "is_retained_paid",
    )[:3] == [
        (datetime(2024, 2, 29), True, True),
        (datetime(2024, 3, 31), True, False),
        (datetime(2024, 4, 30), False, False),
    ]


def test_service_cost_is_prorated_per_month_and_rounded_once(business):
    reporting = business(
        [
            make_period(1, FREE, "2024-01-22"),
            *(
                make_period(2, PREMIUM, "2024-02-01", "2024-02-08 06:00:00")
                for _ in range(2)
            ),
            make_period(3, PREMIUM, "2024-02-01", "2024-02-15 11:59:59.999999"),
            make_period(4, BASIC, "2024-02-01", "2024-02-01"),
        ]
    )
    cost_df = value.compute_service_cost(reporting.periods, reporting.cutoff)
    assert rows_of(
        cost_df, "customer_id", "month(month_start)", "string(prorated_service_cost)"
    ) == [
        (1, 1, "1.00"),
        (1, 2, "3.10"),
        (1, 3, "3.10"),
        (1, 4, "1.55"),
        (2, 2, "0.01"),
        (3, 2, "0.00"),
    ]


def test_missing_amounts_are_imputed_from_list_price(business):
    payments = [
        make_payment("initial", "succeeded", "2024-01-01", "18"),
        make_payment("retry", "succeeded", "2024-01-02", "pending"),
        make_payment("refund", "succeeded", "2024-01-03", None),
        make_payment(None, "succeeded", "2024-01-04", None),
        make_payment("renewal", "failed", "2024-01-05"),
        make_payment("renewal", "succeeded", "2024-01-06", period_key="nowhere"),
    ]
    contribution_df = business(
        [make_period(1, BASIC, "2024-01-01", "2024-02-01")], payments
    ).customer_monthly_contribution
    assert rows_of(contribution_df) == [
        (1, date(2024, 1, 1), 18, 38, -20, 18, Decimal("6.2"), Decimal("11.8"), 3, 4)
    ]


def test_seven_day_recovery_window_includes_both_bounds(business):
    payments = [
        make_payment("retry", "failed", "2023-12-31"),
        *(
            make_payment("initial", "failed", "2024-01-01"),
            make_payment("retry", "succeeded", "2024-01-08"),
        ),
        *(
            make_payment("renewal", "failed", "2024-02-01"),
            make_payment("retry", "succeeded", "2024-02-08 00:00:00.000001"),
        ),
        *(
            make_payment("retry", "failed", "2024-03-01"),
            make_payment("renewal", "succeeded", "2024-03-01", attempt="1"),
        ),
        *(
            make_payment("renewal", "failed", "2024-04-01"),
            make_payment("renewal", "succeeded", "2024-04-02"),
        ),
    ]
    episodes_df = business(
        [make_period(1, BASIC, "2024-01-01")], payments
    ).payment_recovery_episodes
    assert rows_of(
        episodes_df,
        "payment_episode_id",
        "int(recovery_hours)",
        "recovered_within_7_days",
    ) == [
        ("s0:1", 168, True),
        ("s0:2", 168, False),
        ("s0:3", 0, True),
        ("s0:4", None, False),
    ]


def test_conversion_windows_include_start_and_exclude_end(business):
    assignments = [
        make_assignment(1, "2024-01-10"),
        make_assignment(1, "2023-12-11"),
        make_assignment(1, "2024-01-10 00:00:01"),
        make_assignment(1, "2024-02-01", campaign="2"),
        make_assignment(1, "2024-01-02", campaign="2"),
        make_assignment(99, "2024-01-10"),
    ]
    reporting = business([make_period(1, BASIC, "2024-02-01")], assignments=assignments)
    for result_df in (reporting.conversions, reporting.campaign_assignment_outcomes):
        assert rows_of(
            result_df.filter("converted_within_30_days"), "assignment_id"
        ) == [("a0",), ("a3",)]


def test_ninety_day_value_is_reported_only_for_complete_windows(business):
    payments = [
        make_payment("initial", "succeeded", "2024-01-01"),
        make_payment(None, "succeeded", "2024-02-01", None),
        make_payment("renewal", "succeeded", "2024-03-31"),
    ]
    assignments = [
        make_assignment(1, "2024-01-01"),
        make_assignment(99, "2024-01-01"),
        make_assignment(1, "2024-02-01"),
    ]
    outcomes_df = business(
        [make_period(1, BASIC, "2023-06-01")], payments, assignments
    ).campaign_assignment_outcomes
    assert rows_of(outcomes_df, "assignment_id", *outcomes_df.columns[-4:]) == [
        ("a0", 40, Decimal("18.4"), Decimal("21.6"), 1),
        ("a1", 0, 0, 0, 0),
        ("a2", None, None, None, None),
    ]


def test_revenue_bridge_classifies_six_movements_and_separates_reactivated_from_new(
    business,
):
    periods = [
        make_period(1, BASIC, "2024-01-05", "2024-01-20"),
        make_period(1, BASIC, "2024-04-02"),
        make_period(2, BASIC, "2024-01-05", "2024-02-10", "upgrade"),
        make_period(2, PREMIUM, "2024-02-10", "2024-03-10", "downgrade"),
        make_period(2, BASIC, "2024-03-10"),
        make_period(3, PREMIUM, "2024-01-05", "2024-02-10"),
        make_period(4, PREMIUM, "2024-02-05", "2024-03-10", "upgrade"),
        make_period(4, UNPRICED, "2024-03-10"),
    ]
    reporting = business(periods)
    assert rows_of(
        build_recurring_revenue_bridge(
            reporting.customer_monthly_state, get_plan_terms(reporting.model)
        )
    ) == [
        # Metric columns: opening; new, reactivated, churned, unpriced, expansion, contraction; closing; retention.
        (date(2024, 1, 1), True, 0, 70, 0, 0, 0, 0, 0, 70, None),
        (date(2024, 2, 1), True, 70, 50, 0, -50, 0, 30, 0, 100, 50 / 70),
        (date(2024, 3, 1), True, 100, 0, 0, 0, -50, 0, -30, 20, 20 / 50),
        (date(2024, 4, 1), False, 20, 0, 20, 0, 0, 0, 0, 40, 1.0),
    ]


def test_lift_reports_confidence_interval_and_sample_ratio_z_score(business):
    treatment_assignments = [
        make_assignment(prospect, "2024-01-05")
        for prospect in (1, 2, 3, 4, 5, 91, 92, 93)
    ]
    reporting = business(
        assignments=[
            *treatment_assignments,
            make_assignment(94, "2024-01-05", "holdout"),
        ],
        through="2024-04-30",
    )
    (row,) = rows_of(
        compute_lift_confidence(
            reporting.conversions, reporting.campaigns, reporting.cutoff
        )
    )
    # Adjusted rates are 6/10 and 1/3, the standard error of their difference is 0.31317, and the expected treatment count is 4.5 of 9.
    assert row[:4] == (1, "2024_Q1", 8, 1)
    assert row[4:] == pytest.approx(
        (5 / 8, -0.34714, 0.88048, False, 3.5 / 1.5, False), abs=1e-5
    )


def test_plan_transitions_link_only_contiguous_periods(business):
    periods = [
        make_period(1, BASIC, "2024-01-01", "2024-02-10", "upgrade"),
        make_period(1, PREMIUM, "2024-02-10"),
        make_period(2, BASIC, "2024-01-01", "2024-02-03"),
        make_period(2, BASIC, "2024-02-04", "2024-02-20"),
    ]
    assert rows_of(lifecycle.count_plan_transitions(business(periods).successions)) == [
        (date(2024, 2, 1), "cancellation", BASIC, False, None, 2, 1),
        (date(2024, 2, 1), "upgrade", BASIC, True, PREMIUM, 1, 1),
    ]


def test_forecast_applies_observed_transition_rates(business):
    reporting = business(
        [
            make_period(1, BASIC, "2024-01-01"),
            make_period(2, BASIC, "2024-01-01", "2024-03-10"),
        ]
    )
    forecast_df = forecast_plan_migration(
        reporting.customer_monthly_state, get_plan_terms(reporting.model)
    )
    rows = [row[1:] for row in rows_of(forecast_df.filter("months_ahead <= 2"))]
    # The basic plan has a monthly retention rate of 3/4 and a margin of 13.80.
    assert [row[2] for row in rows] == pytest.approx([1, 1.25, 1.4375, 1, 0.75, 0.5625])
    assert [row[3] for row in rows] == pytest.approx([0, 0, 0, 13.8, 10.35, 7.7625])


def test_signup_funnel_counts_cumulative_paid_conversions_at_each_monthly_anniversary(
    business,
):
    periods = [
        make_period(1, BASIC, "2023-06-01"),
        make_period(2, BASIC, "2024-02-10"),
        make_period(3, BASIC, "2024-02-10 00:00:01"),
    ]
    reporting = business(
        [*periods, make_period(4, FREE, "2024-01-10")], through="2024-03-09"
    )
    funnel_df = build_signup_funnel(
        reporting.customers, reporting.periods, reporting.cutoff
    )
    assert [row[1:] for row in rows_of(funnel_df)] == [
        *(("organic", month, 30, month + 1, (month + 1) / 30) for month in range(3)),
        *((None, month, 40, 0, 0.0) for month in range(3)),
    ]


def test_conversion_horizon_buckets_include_lower_bound(business):
    days_before_signup = (-1, 0, 29, 30, 60, 89, 90)
    assignments = [
        make_assignment(1, str(date(2024, 1, 10) - timedelta(days)))
        for days in days_before_signup
    ]
    assignments += [
        make_assignment(99, "2024-01-10"),
        make_assignment(1, "2024-06-01"),
        make_assignment(1, None),
    ]
    outcomes_df = business(
        assignments=assignments, through="2024-07-15"
    ).campaign_assignment_outcomes
    group_key = (1, "2024_Q1", "treatment", date(2024, 1, 1), date(2024, 4, 1))
    assert rows_of(compute_conversion_horizon(outcomes_df)) == [
        (*group_key, 9, 1, 1, 2, 1, 2, 2, 0.4)
    ]


def test_restatements_report_offsetting_changes(business):
    campaign_days = [
        make_campaign_day("2024-01-01", "10"),
        make_campaign_day("2024-01-02", "5"),
        make_campaign_day("2024-02-01", "1"),
    ]
    corrections = [
        make_campaign_day("2024-01-01", "7"),
        make_campaign_day("2024-01-03", "3"),
        make_campaign_day("2024-03-01", "9"),
    ]
    before = business(days=campaign_days, through="2024-03-30")
    after = business(days=campaign_days + corrections)
    assert rows_of(find_restatements(before, after)) == [
        ("spend", date(2024, 1, 1), 15, 15, 0, 2),
        ("spend", date(2024, 2, 1), 1, 1, 0, 0),
    ]
