"""Campaign reports: delivery metrics from the ad platform and incrementality from holdout experiments."""

from pyspark.sql import DataFrame

from cohortlake.catalog import CAMPAIGN_DAILY, DELIVERY_METRICS, UNKNOWN_CAMPAIGN_ID
from cohortlake.functions.amounts import as_money, safe_divide
from cohortlake.functions.expressions import first_matching_name, aliased_columns
from cohortlake.plans.reporting.cutoff import Cutoff
from cohortlake.plans.reporting.outcomes import (
    CONVERSION_DAYS,
    VALUE_DAYS,
    WINDOW_COLUMNS,
    window_column_exprs,
)

ARMS = ("treatment", "holdout")
CAMPAIGN_ATTRIBUTES = (
    "campaign_name",
    "channel",
    "objective",
    "primary_conversion_event",
)

DELIVERY_SUMS = {metric: f"sum({metric})" for metric in DELIVERY_METRICS} | {
    "spend": as_money("sum(spend)")
}

# Additive measures stored for each arm of a measurement window, mapped to their arm-level source columns.
CONVERSION_COMPONENTS = {
    "eligible_30d": "mature_conversion_assignments",
    "conversions_30d": "conversions_30d",
}
VALUE_COMPONENTS = {
    "eligible_90d": "mature_value_assignments",
    "revenue_90d": "effective_net_revenue_90d",
    "contribution_90d": "realized_contribution_90d",
}

_ARM_KEY = ("campaign_id", "measurement_window_id", "assignment_arm")
# Buckets for the lag from assignment to conversion, with their exclusive upper bounds in days.
_LAG_UPPER_BOUNDS = {
    "converted_before": 0,
    "converted_0_30": 30,
    "converted_30_60": 60,
    "converted_60_90": 90,
}


def join_campaign_attributes(
    campaign_days: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Left join campaign attributes to the daily campaign metrics."""
    return campaign_days.join(
        campaigns.select("campaign_id", *CAMPAIGN_ATTRIBUTES), "campaign_id", "left"
    ).select(*CAMPAIGN_DAILY.key, *CAMPAIGN_ATTRIBUTES, *DELIVERY_METRICS)


def compute_daily_performance(
    campaign_days: DataFrame, campaigns: DataFrame, cutoff: Cutoff
) -> DataFrame:
    """Compute click-through rate and unit costs per campaign and day, and flag missing metrics."""
    return join_campaign_attributes(campaign_days, campaigns).selectExpr(
        "*",
        "clicks IS NULL AS is_clicks_missing",
        "spend IS NULL AS is_spend_missing",
        f"metric_date <= {cutoff.day} AS is_complete_date",
        f"{safe_divide('clicks', 'impressions')} AS click_through_rate",
        f"{safe_divide('spend', 'clicks')} AS cost_per_click",
        f"{safe_divide('spend', 'platform_attributed_conversions')} AS platform_cost_per_attributed_conversion",
    )


def aggregate_experiment_arms(
    outcomes: DataFrame, campaigns: DataFrame, cutoff: Cutoff
) -> DataFrame:
    """Aggregate outcomes by known campaign, window and assigned arm, regardless of exposure (intent-to-treat)."""
    metrics = {
        "assigned_eligible_people": "count(*)",
        "exposed_assignments": "count_if(was_exposed)",
        "mature_conversion_assignments": "count_if(is_conversion_outcome_mature)",
        "conversions_30d": "count_if(is_conversion_outcome_mature AND converted_within_30_days)",
        "mature_value_assignments": "count_if(is_value_outcome_mature)",
        "effective_net_revenue_90d": as_money("sum(effective_net_revenue_90d)"),
        "prorated_service_cost_90d": as_money("sum(prorated_service_cost_90d)"),
        "realized_contribution_90d": as_money("sum(realized_contribution_90d)"),
        "imputed_amount_events_90d": "sum(imputed_amount_events_90d)",
    }
    return (
        outcomes.filter(f"campaign_id != {UNKNOWN_CAMPAIGN_ID}")
        .groupBy(*_ARM_KEY)
        .agg(*aliased_columns(**metrics))
        .join(
            campaigns.select("campaign_id", *CAMPAIGN_ATTRIBUTES), "campaign_id", "left"
        )
        .selectExpr(
            "campaign_id",
            *CAMPAIGN_ATTRIBUTES,
            "measurement_window_id",
            "assignment_arm",
            *window_column_exprs(cutoff),
            *metrics,
            f"{safe_divide('conversions_30d', 'mature_conversion_assignments')} AS conversion_rate_30d",
            f"{safe_divide('effective_net_revenue_90d', 'mature_value_assignments')} AS mean_effective_net_revenue_90d",
            f"{safe_divide('realized_contribution_90d', 'mature_value_assignments')} AS mean_realized_contribution_90d",
        )
    )


def lift_expr(metric: str, sample_size: str) -> str:
    """Return a SQL expression for absolute lift: the treatment mean minus the holdout mean.

    The subtraction uses exact decimals over a common denominator, so equal means give exactly 0 and a
    small lift between large means doesn't lose precision.
    """

    def cross_multiply(arm: str, other_arm: str) -> str:
        return f"CAST({arm}_{metric} AS DECIMAL(22, 2)) * CAST({other_arm}_{sample_size} AS DECIMAL(14, 0))"

    denominator = f"CAST(treatment_{sample_size} AS DOUBLE) * holdout_{sample_size}"
    return safe_divide(
        f"{cross_multiply('treatment', 'holdout')} - {cross_multiply('holdout', 'treatment')}",
        denominator,
    )


def incremental(metric: str, sample_size: str) -> str:
    """Return a SQL expression for the campaign's incremental total: lift times the treatment arm's size."""
    return f"{lift_expr(metric, sample_size)} * treatment_{sample_size}"


def compute_incremental_performance(
    arms: DataFrame, campaign_days: DataFrame
) -> DataFrame:
    """Compute per-arm measures, lift, and incremental CAC, ROAS and ROI for each campaign and quarter.

    Measurement windows are calendar quarters, so spend is aggregated by quarter and attached with an equi-join.
    """
    components = {
        f"{arm}_{name}": f"max(IF(assignment_arm = '{arm}', {column}, NULL))"
        for group in (CONVERSION_COMPONENTS, VALUE_COMPONENTS)
        for arm in ARMS
        for name, column in group.items()
    }
    group_columns = (
        "campaign_id",
        *CAMPAIGN_ATTRIBUTES,
        "measurement_window_id",
        *WINDOW_COLUMNS,
    )
    quarterly_spend = campaign_days.groupBy(
        "campaign_id",
        *aliased_columns(measurement_window_start="trunc(metric_date, 'QUARTER')"),
    ).agg(
        *aliased_columns(
            spend=as_money("sum(spend)"), missing_spend_days="count_if(spend IS NULL)"
        )
    )

    def if_final(days: int, expr: str) -> str:
        return f"IF(is_measurement_window_final_{days}d, {expr}, NULL)"

    customers = if_final(
        CONVERSION_DAYS, incremental("conversions_30d", "eligible_30d")
    )
    revenue = if_final(VALUE_DAYS, incremental("revenue_90d", "eligible_90d"))
    contribution = if_final(VALUE_DAYS, incremental("contribution_90d", "eligible_90d"))
    valid_spend = "IF(spend > 0 AND missing_spend_days = 0, spend, NULL)"
    return (
        arms.filter("measurement_window_id IS NOT NULL")
        .groupBy(*group_columns)
        .agg(
            *aliased_columns(
                **components, imputed_amount_events_90d="sum(imputed_amount_events_90d)"
            )
        )
        .join(quarterly_spend, ["campaign_id", "measurement_window_start"], "left")
        .selectExpr(
            *group_columns,
            "spend",
            "coalesce(missing_spend_days, 0) AS missing_spend_days",
            *components,
            "imputed_amount_events_90d",
            f"{if_final(CONVERSION_DAYS, lift_expr('conversions_30d', 'eligible_30d'))} AS incremental_conversion_lift",
            f"{customers} AS estimated_incremental_customers_30d",
            f"IF({customers} > 0, {safe_divide(valid_spend, customers)}, NULL) AS incremental_customer_acquisition_cost",
            f"{revenue} AS estimated_incremental_revenue_90d",
            f"{contribution} AS estimated_incremental_contribution_90d",
            f"{safe_divide(revenue, valid_spend)} AS incremental_roas_90d",
            f"{safe_divide(f'{contribution} - spend', valid_spend)} AS incremental_roi_90d",
        )
    )


def compute_conversion_horizon(outcomes: DataFrame) -> DataFrame:
    """Compute each arm's conversion lag distribution and the share of 90-day conversions within 30 days.

    Only measurement windows that are final at 90 days are included.
    """
    lag_bucket = first_matching_name(
        {
            "immature": "NOT is_value_outcome_mature",
            **{
                name: f"conversion_timestamp < assigned_at + INTERVAL {days} DAYS"
                for name, days in _LAG_UPPER_BOUNDS.items()
            },
            "not_converted_90d": "true",
        }
    )
    counts = {
        name: f"count_if(band = '{name}')"
        for name in ("immature", *_LAG_UPPER_BOUNDS, "not_converted_90d")
    }
    conversions_90d = "converted_0_30 + converted_30_60 + converted_60_90"
    return (
        outcomes.filter(
            f"campaign_id != {UNKNOWN_CAMPAIGN_ID} AND assigned_at IS NOT NULL"
        )
        .filter("is_measurement_window_final_90d")
        .selectExpr("*", f"{lag_bucket} AS band")
        .groupBy(
            *_ARM_KEY, "measurement_window_start", "measurement_window_end_exclusive"
        )
        .agg(*aliased_columns(assignments="count(*)", **counts))
        .selectExpr(
            "*", f"{safe_divide('converted_0_30', conversions_90d)} AS captured_share"
        )
    )
