"""Apply micro-batches to a table store with exactly-once semantics."""

from collections import ChainMap
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cohortlake.catalog import SourceTable, Tables
from cohortlake.errors import CheckFailed
from cohortlake.operators.joins import lookup_join
from cohortlake.plans.model.conform import ARRIVAL_ORDER, get_current_rows
from cohortlake.sources.folder import create_local_df
from cohortlake.sources.scratch import materialize, scratch_scope
from cohortlake.sources.store import Draft, TableStore


def start(
    stream: DataFrame,
    store: TableStore,
    apply_batch: Callable[[Draft, DataFrame], None],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that writes to ``store``. It must be the store's only writer.

    The query stops after processing all available data, unless ``every`` sets a trigger interval such as
    ``"1 minute"``. Each batch ID is committed atomically with its changes, so replayed batches are skipped.
    """
    checkpoint = f"{store.root}/checkpoint"
    if "batch_id" in store.latest().notes and not store.files.exists(checkpoint):
        raise CheckFailed(
            f"{checkpoint} is gone, so new batches can't be told from committed ones."
        )

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        snapshot = store.latest()
        if batch_id <= snapshot.notes.get("batch_id", -1):
            # A stateful query saves its state only if the batch is fully consumed.
            batch.write.format("noop").mode("append").save()
            return
        with scratch_scope(store.spark), snapshot.draft() as draft:
            apply_batch(draft, batch)
            draft.merge_small_folders()
            draft.commit(batch_id=batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(commit_batch)
        .trigger(**trigger)
    )
    return writer.start(checkpointLocation=checkpoint)


def read_or_empty(store: TableStore, name: str, schema: str) -> DataFrame:
    """Read the columns in ``schema`` from a table, or return an empty DataFrame if it doesn't exist yet."""
    snapshot = store.latest()
    empty_df = create_local_df(store.spark, [], schema)
    return snapshot[name].select(*empty_df.columns) if name in snapshot else empty_df


def upsert_current_rows(
    draft: Draft,
    table: SourceTable,
    batch: DataFrame,
    parents: Tables,
    columns: Sequence[str],
) -> DataFrame:
    """Upsert the batch's latest delivery for each key if it is new or supersedes the stored row.

    ``parents`` holds the staging tables referenced by foreign keys. ``columns`` must include the key and
    version columns. Returns the upserted rows together with the rows they replaced.
    """
    columns = list(dict.fromkeys([*columns, "selected_raw_row_id", "extracted_at"]))
    incoming = get_current_rows(
        ChainMap({table.staging_name: batch}, parents), table, columns
    )
    if table.name not in draft:
        return draft.replace(table.name, incoming)

    incoming = materialize(incoming, "best")
    rank_expr = f"struct({', '.join((*table.version, *ARRIVAL_ORDER))})"
    existing = draft.having_key(table.name, incoming, *table.key)
    existing_ranked = existing.selectExpr(
        *table.key, "struct(*) AS held", f"{rank_expr} AS held_rank"
    )
    upserts = materialize(
        lookup_join(incoming, existing_ranked, *table.key).filter(
            f"held IS NULL OR {rank_expr} > held_rank"
        ),
        "winners",
    )
    draft.upsert(table.name, upserts.select(*columns), table.key)
    return upserts.select(*columns).unionByName(
        upserts.filter("held IS NOT NULL").select("held.*")
    )
