"""Tests that a refresh shuffles only affected rows, even when the incoming keys are too many to broadcast."""

from cohortlake.sources.store import TableStore
from tests.comparison import rows_of
from tests.usage import (
    deliveries,
    collect_stage_metrics,
    create_low_broadcast_threshold_session,
)


def test_stored_rows_with_unmatched_keys_are_not_shuffled(spark, tmp_path):
    session = create_low_broadcast_threshold_session(spark)
    with TableStore(session, tmp_path).latest().draft() as draft:
        draft.replace("numbers", session.range(20_000))
        stage_metrics = collect_stage_metrics(
            session,
            lambda: rows_of(draft.having_key("numbers", session.range(500), "id")),
        )
    assert sorted(stage_metrics.result) == [(row_id,) for row_id in range(500)]
    assert stage_metrics.shuffled_rows < 5_000
