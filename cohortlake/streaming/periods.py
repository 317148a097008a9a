"""Keep the typed subscription periods up to date, applying late corrections and ignoring stale versions."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cohortlake.catalog import MODEL_SCHEMAS, PERIODS, Tables
from cohortlake.plans.model.conform import model_columns
from cohortlake.sources.store import Draft, TableStore
from cohortlake.streaming.runner import upsert_current_rows, start, read_or_empty


def maintain_periods(
    deliveries: DataFrame, parents: Tables, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Upsert a stream of period deliveries into the store. ``parents`` must contain the staged customers and plans."""

    def upsert_batch(draft: Draft, batch: DataFrame) -> None:
        upsert_current_rows(draft, PERIODS, batch, parents, model_columns(PERIODS))

    return start(deliveries, store, upsert_batch, every)


def current_periods(store: TableStore) -> DataFrame:
    """Return the current version of each subscription period."""
    return read_or_empty(store, PERIODS.name, MODEL_SCHEMAS[PERIODS.name])
