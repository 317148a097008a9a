"""Join two streams into a low-latency feed of signups that follow an experiment assignment."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cohortlake.catalog import ASSIGNMENTS, CUSTOMERS, SourceTable
from cohortlake.concurrency import map_concurrently
from cohortlake.functions.calendar import hours_between
from cohortlake.functions.expressions import all_not_null
from cohortlake.operators.joins import (
    having_key,
    lookup_join,
    filter_new_records,
    union_by_name,
)
from cohortlake.operators.ordered import running_sum, with_preceding
from cohortlake.operators.skew import get_shuffle_partitions
from cohortlake.plans.model.conform import cast_deliveries
from cohortlake.plans.reporting.outcomes import CONVERSION_DAYS
from cohortlake.sources.scratch import materialize
from cohortlake.sources.store import Draft, TableStore
from cohortlake.streaming.runner import start, read_or_empty

FEED_TABLE = "signup_conversions"

# Columns stored as join state for each side, to match rows that arrive later on the other side.
_COLUMNS_BY_SOURCE = {
    ASSIGNMENTS: ("prospect_key", "assignment_id", "assigned_at"),
    CUSTOMERS: ("prospect_key", "customer_id", "signup_timestamp"),
}
_SCHEMA = (
    "assignment_id STRING, customer_id BIGINT, assigned_at TIMESTAMP, signup_timestamp TIMESTAMP, "
    "hours_to_signup DOUBLE"
)
# Each assignment's matches are distributed across tasks in chunks of this size.
_MATCH_CHUNK_SIZE = 1_000


def match_signups(assignments: DataFrame, signups: DataFrame) -> DataFrame:
    """Range-join each assignment to its prospect's signups within the conversion window.

    There are no pairwise comparisons, so the cost scales with the number of matches. One ordered pass indexes
    each prospect's signups and counts how many precede the start and end of each assignment's window. The
    indices between those counts identify the matches, which are fetched with an equi-join.
    """
    # Emit two events per signup: one at the signup time and one at the earliest assignment time it can match.
    signup_events = signups.selectExpr(
        "*",
        "xxhash64(customer_id) AS tiebreak",
        f"stack(2, signup_timestamp, 1, signup_timestamp - INTERVAL {CONVERSION_DAYS} DAYS, 0) AS (at, is_own_time)",
    )
    timeline = with_preceding(
        union_by_name(
            [
                assignments.selectExpr(
                    "*", "assigned_at AS at", "xxhash64(assignment_id) AS tiebreak"
                ),
                signup_events,
            ]
        ),
        "prospect_key",
        ("at", "assignment_id IS NULL", "tiebreak", "customer_id"),
        passed=running_sum("is_own_time"),
        in_reach=running_sum("1 - is_own_time"),
    )
    timeline = materialize(
        timeline.fillna(0, ["passed"]).filter("in_reach > passed"), "timeline"
    )
    indexed_signups = timeline.filter("is_own_time = 1").selectExpr(
        *signups.columns, "passed AS number"
    )
    match_indices = (
        timeline.filter("assignment_id IS NOT NULL")
        .selectExpr(
            "*",
            f"explode(sequence(passed, in_reach - 1, {_MATCH_CHUNK_SIZE})) AS first",
        )
        .repartition(
            get_shuffle_partitions(timeline.sparkSession),
            "assignment_id",
            "assigned_at",
            "first",
        )
        .selectExpr(
            "*",
            f"explode(sequence(first, least(first + {_MATCH_CHUNK_SIZE}, in_reach) - 1)) AS number",
        )
        .select(*assignments.columns, "number")
    )
    return lookup_join(
        match_indices, indexed_signups, "prospect_key", "number"
    ).selectExpr(
        "assignment_id",
        "customer_id",
        "assigned_at",
        "signup_timestamp",
        f"{hours_between('assigned_at', 'signup_timestamp')} AS hours_to_signup",
    )


def _append_new_rows(draft: Draft, name: str, df: DataFrame) -> DataFrame:
    df = df.distinct()
    if name in draft:
        df = filter_new_records(materialize(df, name), draft[name], *df.columns)
    return draft.append(name, df)


def _match_batch(draft: Draft, batch: DataFrame) -> None:
    incoming = materialize(batch, "arrived")
    existing_assignments = draft.get(ASSIGNMENTS.name)

    def update_join_state(source: SourceTable) -> DataFrame:
        return _append_new_rows(
            draft,
            source.name,
            incoming.select(*_COLUMNS_BY_SOURCE[source]).filter(
                all_not_null(_COLUMNS_BY_SOURCE[source])
            ),
        )

    new_rows = map_concurrently(draft.spark, _COLUMNS_BY_SOURCE, update_join_state)
    matches = [
        match_signups(
            new_rows[ASSIGNMENTS],
            draft.having_key(CUSTOMERS.name, new_rows[ASSIGNMENTS], "prospect_key"),
        )
    ]
    if existing_assignments is not None:
        matches.append(
            match_signups(
                having_key(existing_assignments, new_rows[CUSTOMERS], "prospect_key"),
                new_rows[CUSTOMERS],
            )
        )
    _append_new_rows(draft, FEED_TABLE, union_by_name(matches))


def feed_signups(
    assignments: DataFrame,
    customers: DataFrame,
    store: TableStore,
    every: str | None = None,
) -> StreamingQuery:
    """Append each match to the feed exactly once, regardless of arrival order. Superseded deliveries also match."""
    streams = {ASSIGNMENTS: assignments, CUSTOMERS: customers}
    combined_stream = union_by_name(
        cast_deliveries(streams[source], source).select(*columns)
        for source, columns in _COLUMNS_BY_SOURCE.items()
    )
    return start(combined_stream, store, _match_batch, every)


def signup_feed(store: TableStore) -> DataFrame:
    """Return all signup conversions matched so far."""
    return read_or_empty(store, FEED_TABLE, _SCHEMA)
