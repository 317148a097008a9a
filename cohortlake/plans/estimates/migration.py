"""Forecast of the current paying customer base from historical monthly plan transitions."""

from pyspark.sql import DataFrame

from cohortlake.functions.expressions import aliased_columns

HORIZON_MONTHS = 24
NOT_PAYING = 0


def forecast_plan_migration(
    monthly_state: DataFrame, plans: DataFrame, months: int = HORIZON_MONTHS
) -> DataFrame:
    """Forecast customers and margin by acquisition channel, plan and month ahead, assuming no new customers.

    Spark aggregates the transition counts, which define one Markov chain per channel with one state per plan.
    """
    channel_column = "initial_acquisition_channel"
    # Each customer has one row per month, so only their latest complete month has a null target.
    transitions = (
        monthly_state.filter("is_complete_month")
        .selectExpr("*", f"coalesce(closing_plan_id, {NOT_PAYING}S) AS origin")
        .selectExpr(
            "*",
            "lead(origin) OVER (PARTITION BY customer_id ORDER BY month_start) AS target",
        )
        .groupBy(channel_column, "origin", "target")
        .count()
    )
    states = transitions.groupBy(channel_column, "origin").agg(
        *aliased_columns(
            customers="sum(IF(target IS NULL, count, 0D))",
            moved="sum(IF(target IS NULL, 0, count))",
            targets="map_from_entries(collect_list(struct(target, count)) FILTER (WHERE target IS NOT NULL))",
        )
    )
    transition_prob = "IF(state.moved = 0, int(state.origin = plan), coalesce(state.targets[plan], 0) / state.moved)"
    inflow = f"aggregate(states, 0D, (sum, state) -> sum + element_at(path, -1)[state.origin] * {transition_prob})"
    forecast_expr = (
        f"aggregate(array_repeat(0, {months}), array(map_from_arrays(states.origin, states.customers)), "
        f"(path, month) -> array_append(path, transform_values(path[0], (plan, today) -> {inflow})))"
    )
    margins = plans.selectExpr(
        "plan_id AS plan_state",
        "monthly_price - estimated_monthly_variable_cost AS margin",
    )
    return (
        states.groupBy(channel_column)
        .agg(
            *aliased_columns(
                states="collect_list(struct(origin, customers, moved, targets))"
            )
        )
        .selectExpr(
            channel_column,
            "array_sort(states, (one, other) -> int(one.origin) - other.origin) AS states",
        )
        .selectExpr(
            channel_column, f"posexplode({forecast_expr}) AS (months_ahead, base)"
        )
        .selectExpr("*", "explode(base) AS (plan_state, expected_customers)")
        .join(margins, "plan_state", "left")
        .selectExpr(
            channel_column,
            "plan_state",
            "months_ahead",
            "expected_customers",
            f"IF(plan_state = {NOT_PAYING}, 0D, expected_customers * margin) AS expected_margin",
        )
    )
