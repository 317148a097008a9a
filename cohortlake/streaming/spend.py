"""Incrementally maintain monthly campaign totals as corrections replace earlier daily metrics."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cohortlake.catalog import CAMPAIGN_DAILY, Tables
from cohortlake.functions.calendar import truncate_to_month
from cohortlake.functions.expressions import aliased_columns
from cohortlake.plans.reporting.campaigns import DELIVERY_SUMS
from cohortlake.sources.store import Draft, TableStore
from cohortlake.streaming.runner import upsert_current_rows, start, read_or_empty

TOTALS_TABLE = "campaign_monthly_totals"

_KEY = ("campaign_id", "month_start")
_SCHEMA = (
    "campaign_id INT, month_start DATE, reported_days BIGINT, impressions BIGINT, clicks BIGINT, "
    "spend DECIMAL(20, 2), platform_attributed_conversions BIGINT, missing_spend_days BIGINT"
)


def _with_month(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", f"{truncate_to_month('metric_date')} AS month_start")


def maintain_spend(
    deliveries: DataFrame, parents: Tables, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Upsert a stream of daily campaign metrics into the store. ``parents`` must contain the staged campaigns.

    Only the months affected by a batch are re-aggregated. Totals are computed from the current daily rows, so
    superseded values need no explicit retraction.
    """

    def upsert_batch(draft: Draft, batch: DataFrame) -> None:
        changed_rows = upsert_current_rows(
            draft,
            CAMPAIGN_DAILY,
            batch,
            parents,
            [*CAMPAIGN_DAILY.fields, "generated_for_date"],
        )
        affected_month_dates = (
            _with_month(changed_rows)
            .select(*_KEY)
            .distinct()
            .selectExpr(
                "campaign_id",
                "explode(sequence(month_start, last_day(month_start))) AS metric_date",
            )
        )
        daily_metrics = _with_month(
            draft.having_key(
                CAMPAIGN_DAILY.name, affected_month_dates, *CAMPAIGN_DAILY.key
            )
        )
        totals = daily_metrics.groupBy(*_KEY).agg(
            *aliased_columns(
                reported_days="count(*)",
                **DELIVERY_SUMS,
                missing_spend_days="count_if(spend IS NULL)",
            )
        )
        draft.upsert(TOTALS_TABLE, totals, _KEY)

    return start(deliveries, store, upsert_batch, every)


def monthly_totals(store: TableStore) -> DataFrame:
    """Return the current totals, one row per campaign and month."""
    return read_or_empty(store, TOTALS_TABLE, _SCHEMA)
