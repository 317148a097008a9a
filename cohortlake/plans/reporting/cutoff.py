"""The reporting cutoff: the last day for which every business source has data. All maturity rules depend on it."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cohortlake.catalog import DAILY_TABLES
from cohortlake.concurrency import map_concurrently
from cohortlake.functions.calendar import truncate_to_month
from cohortlake.plans.model.tables import Model


@dataclass(frozen=True)
class Cutoff:
    """The cutoff as SQL literals, so that it is constant-folded into query plans instead of joined to each row."""

    data_through_date: date | None

    @property
    def day(self) -> str:
        """SQL expression for the last day with complete data."""
        return (
            f"DATE '{self.data_through_date}'"
            if self.data_through_date
            else "CAST(NULL AS DATE)"
        )

    @property
    def month(self) -> str:
        """SQL expression for the first day of the cutoff month."""
        return truncate_to_month(self.day)

    @property
    def instant(self) -> str:
        """SQL expression for the exclusive cutoff timestamp: midnight at the start of the next day."""
        return f"CAST(date_add({self.day}, 1) AS TIMESTAMP)"

    def completes(self, month_start: str) -> str:
        """Return a SQL predicate that is true if the month ends on or before the cutoff date."""
        return f"last_day({month_start}) <= {self.day}"

    def as_frame(self, spark: SparkSession) -> DataFrame:
        return spark.sql(
            f"SELECT {self.day} AS data_through_date, {self.instant} AS data_through_exclusive"
        )


def find_cutoff(model: Model) -> Cutoff:
    """Return the earliest of the daily tables' latest business dates, ignoring tables that have none."""
    latest_dates = map_concurrently(
        model.spark, DAILY_TABLES, model.latest_business_date
    )
    return Cutoff(min(filter(None, latest_dates.values()), default=None))
