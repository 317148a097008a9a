"""Track whether each subscription's latest bill is paid, recovered or failing, based on the payment stream."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cohortlake.catalog import PAYMENTS, Tables
from cohortlake.plans.reporting.billing import billing_status
from cohortlake.sources.store import Draft, TableStore
from cohortlake.streaming.runner import upsert_current_rows, start, read_or_empty

STATUS_TABLE = "billing_status"

_PERIOD_KEY = "subscription_period_id"
_SCHEMA = (
    "subscription_period_id STRING, billing_episode_number BIGINT, episode_started_at TIMESTAMP, "
    "failed_attempt_count BIGINT, first_failed_at TIMESTAMP, recovered_at TIMESTAMP, billing_status STRING"
)


def maintain_billing(
    deliveries: DataFrame, parents: Tables, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Upsert a stream of payment deliveries into the store. ``parents`` must contain the staged periods.

    A late-arriving attempt can renumber a period's episodes, and a correction can move an attempt to another
    period. Any period that gains or loses an attempt is therefore recomputed from all of its attempts.
    """
    columns = [
        column for column in PAYMENTS.fields if column not in ("customer_id", "amount")
    ]

    def upsert_batch(draft: Draft, batch: DataFrame) -> None:
        changed_payments = upsert_current_rows(draft, PAYMENTS, batch, parents, columns)
        affected_periods = (
            changed_payments.select(_PERIOD_KEY)
            .filter(f"{_PERIOD_KEY} IS NOT NULL")
            .distinct()
        )
        updated_status = billing_status(
            draft.having_key(PAYMENTS.name, affected_periods, _PERIOD_KEY)
        )
        # A period with no remaining episodes gets a tombstone row of nulls, which overrides its old status.
        draft.upsert(
            STATUS_TABLE,
            affected_periods.join(updated_status, _PERIOD_KEY, "left"),
            [_PERIOD_KEY],
        )

    return start(deliveries, store, upsert_batch, every)


def latest_bills(store: TableStore) -> DataFrame:
    """Return the latest billing episode for each period that has one."""
    return read_or_empty(store, STATUS_TABLE, _SCHEMA).filter(
        "billing_status IS NOT NULL"
    )
