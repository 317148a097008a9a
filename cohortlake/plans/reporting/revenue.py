"""Monthly recurring revenue (MRR) bridge, showing the revenue impact that churn counts alone miss."""

from pyspark.sql import DataFrame

from cohortlake.functions.amounts import from_cents, to_cents, safe_divide, total
from cohortlake.functions.expressions import first_matching_name, aliased_columns

# Rules for classifying a customer's MRR movement. The first matching rule applies.
_MOVEMENTS = {
    "new": "month_start = paid_cohort_month",
    "reactivated": "NOT was_paying",
    "churned": "NOT is_closing_paid_customer",
    "unpriced": "price IS NULL OR price_before IS NULL",
    "expansion": "price > price_before",
    "contraction": "true",
}


def build_recurring_revenue_bridge(
    monthly_state: DataFrame, plans: DataFrame
) -> DataFrame:
    """Compute opening MRR, six signed movements and closing MRR per month, at list prices.

    The movements sum exactly to closing minus opening MRR. A customer is new only in their cohort month. A plan
    without a valid price adds no revenue; transitions to and from it are reported separately and excluded from
    net revenue retention.
    """
    prices = plans.selectExpr(
        "plan_id AS closing_plan_id", f"{to_cents('monthly_price')} AS price"
    )
    # Each customer has one row per month, which bounds the window partition size.
    window_spec = "OVER (PARTITION BY customer_id ORDER BY month_start)"
    customer_months = monthly_state.join(prices, "closing_plan_id", "left").selectExpr(
        "*",
        f"lag(price) {window_spec} AS price_before",
        f"lag(is_closing_paid_customer, 1, false) {window_spec} AS was_paying",
    )
    change = "coalesce(price, 0) - coalesce(price_before, 0)"
    movements = {
        f"{name}_revenue": from_cents(total(f"IF(movement = '{name}', {change}, 0)"))
        for name in _MOVEMENTS
    }
    is_comparable = "was_paying AND movement != 'unpriced'"
    retained_mrr, baseline_mrr = (
        total(f"IF({is_comparable}, {column}, 0)")
        for column in ("price", "price_before")
    )
    return (
        customer_months.selectExpr(
            "*", f"{first_matching_name(_MOVEMENTS)} AS movement"
        )
        .groupBy("month_start", "is_complete_month")
        .agg(
            *aliased_columns(
                opening_revenue=from_cents(total("price_before")),
                **movements,
                closing_revenue=from_cents(total("price")),
                net_revenue_retention=safe_divide(retained_mrr, baseline_mrr),
            )
        )
    )
