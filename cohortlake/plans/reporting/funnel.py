"""Signup-to-paid conversion funnel by signup cohort."""

from pyspark.sql import DataFrame

from cohortlake.functions.amounts import safe_divide, total
from cohortlake.functions.calendar import truncate_to_month, whole_months_between
from cohortlake.functions.expressions import aliased_columns
from cohortlake.plans.reporting.cutoff import Cutoff
from cohortlake.plans.reporting.periods import filter_paid_periods

_COHORT_KEY = ("signup_month", "initial_acquisition_channel")


def build_signup_funnel(
    customers: DataFrame, periods: DataFrame, cutoff: Cutoff
) -> DataFrame:
    """Compute cumulative paid conversion by signup month, channel and monthly anniversary up to the cutoff.

    Each customer is reduced to two month numbers: their latest anniversary and their first after converting.
    Customers are aggregated on these first, so only the counts are exploded into months.
    """
    first_paid = (
        filter_paid_periods(periods)
        .groupBy("customer_id")
        .agg(*aliased_columns(first_paid_at="min(started_at)"))
    )
    last_unpaid_month = whole_months_between(
        "signup_timestamp", "(first_paid_at - INTERVAL 1 MICROSECOND)"
    )
    month_columns = aliased_columns(
        signup_month=truncate_to_month("signup_timestamp"),
        last_month=whole_months_between("signup_timestamp", cutoff.instant),
        first_paying_month=f"{last_unpaid_month} + 1",
    )
    return (
        customers.filter(f"signup_timestamp <= {cutoff.instant}")
        .join(first_paid, "customer_id", "left")
        .groupBy(*month_columns, "initial_acquisition_channel")
        .count()
        .selectExpr("*", "explode(sequence(0, last_month)) AS month_number")
        .groupBy(*_COHORT_KEY, "month_number")
        .agg(
            *aliased_columns(
                eligible_customers=total("count"),
                converted_customers=total(
                    "IF(first_paying_month <= month_number, count, 0)"
                ),
            )
        )
        .selectExpr(
            "*",
            f"{safe_divide('converted_customers', 'eligible_customers')} AS paid_conversion_rate",
        )
    )
