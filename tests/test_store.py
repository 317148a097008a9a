import shutil
from pathlib import Path
from urllib.parse import urlsplit

import pytest
from pyspark.errors import PySparkException

from cohortlake.errors import CheckFailed, ConcurrentCommit
from cohortlake.sources.folder import create_local_df
from cohortlake.sources.scratch import iterate, materialize, scratch_scope
from cohortlake.sources.store import MAX_FOLDERS, MAX_PATCHES, TableStore
from tests.comparison import rows_of


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_local_df(spark, rows, "id INT, text STRING")


def list_data_dirs(store):
    return list(Path(store.root.removeprefix("file:"), "data").iterdir())


def test_commit_is_atomic_and_preserves_old_snapshots(store, pairs):
    with store.latest().draft() as draft:
        draft.replace("one", pairs((1, "a")))
        first_snapshot = draft.commit()
    with first_snapshot.draft() as draft:
        draft.append("one", pairs((2, "b")))
        draft.replace("other", pairs((3, "c")))
        assert list(store.latest()) == ["one"]
        draft.commit(reason="test")

    latest_snapshot = store.published()
    assert (latest_snapshot.version, latest_snapshot.notes) == (2, {"reason": "test"})
    assert rows_of(latest_snapshot["one"]) == [(1, "a"), (2, "b")]
    assert rows_of(latest_snapshot["other"]) == [(3, "c")]
    assert list(
        map(rows_of, latest_snapshot.split("one", first_snapshot.folders("one")))
    ) == [[(1, "a")], [(2, "b")]]
    assert rows_of(first_snapshot["one"]) == [(1, "a")]


def test_copied_store_reads_from_new_location(spark, store, pairs, tmp_path):
    with store.latest().draft() as draft:
        draft.replace("one", pairs((1, "a")))
        draft.commit()
    copied_store = TableStore(
        spark, shutil.copytree(store.root.removeprefix("file:"), tmp_path / "copy")
    )
    table_df = copied_store.latest()["one"]
    assert rows_of(table_df) == [(1, "a")] and all(
        "/copy/" in file_path for file_path in table_df.inputFiles()
    )


def test_failed_write_rolls_back_all_changes(spark, store, pairs):
    with pytest.raises(PySparkException), store.latest().draft() as draft:
        draft.replace("one", pairs((1, "a")))
        draft.replace("other", spark.range(1).selectExpr("1 DIV id AS broken"))
        draft.commit()
    assert list_data_dirs(store) == []
    with pytest.raises(CheckFailed):
        store.published()


def test_only_first_concurrent_commit_succeeds(store, pairs):
    with pytest.raises(
        ConcurrentCommit
    ), store.latest().draft() as slow_draft, store.latest().draft() as fast_draft:
        slow_draft.replace("one", pairs((1, "slow")))
        fast_draft.replace("one", pairs((1, "fast")))
        fast_draft.commit()
        slow_draft.commit()
    assert rows_of(store.latest()["one"]) == [(1, "fast")]
    assert len(list_data_dirs(store)) == 1


def test_empty_commit_does_not_create_version(store):
    with store.latest().draft() as draft:
        assert draft.commit().version == 0


@pytest.mark.parametrize("base_rows", [3, 20_000])
def test_upsert_keeps_latest_value_and_compacts_patches(spark, store, pairs, base_rows):
    base_df = spark.range(0, base_rows, 1, 1).selectExpr(
        "int(id) AS id", "sha2(string(id), 256) AS text"
    )
    expected = dict(rows_of(base_df))
    with store.latest().draft() as draft:
        draft.replace("table", base_df)
        for step in range(MAX_PATCHES + 3):
            changes = {step % 2: f"v{step}", -step - 1: "new", None: f"null key {step}"}
            draft.upsert("table", pairs(*changes.items()).coalesce(1), ["id"])
            expected |= changes
        table_df = draft.commit()["table"]
    actual = rows_of(table_df)
    assert dict(actual) == expected and len(actual) == len(expected)
    assert len(table_df.inputFiles()) < MAX_PATCHES


@pytest.mark.parametrize("light_patch_bytes", [0, 2**20])
def test_having_key_filters_on_upserted_values(
    store, pairs, monkeypatch, light_patch_bytes
):
    monkeypatch.setattr("cohortlake.sources.store.LIGHT_PATCH_BYTES", light_patch_bytes)
    with store.latest().draft() as draft:
        draft.replace("table", pairs((1, "wanted"), (2, "wanted"), (3, "other")))
        draft.upsert("table", pairs((2, "other"), (3, "wanted")), ["id"])
        assert draft.is_heavily_patched("table") == (light_patch_bytes == 0)
        assert rows_of(draft.having_key("table", pairs((0, "wanted")), "text")) == [
            (1, "wanted"),
            (3, "wanted"),
        ]


def test_append_rejects_incompatible_schema(store, pairs):
    with store.latest().draft() as draft:
        draft.replace("table", pairs((1, "a")))
        for incompatible_df in (
            pairs((2, "b")).selectExpr("text AS id", "text"),
            pairs((2, "b")).drop("text"),
        ):
            with pytest.raises(PySparkException):
                draft.append("table", incompatible_df)


def test_small_appends_are_compacted_without_data_loss(store, pairs):
    rows = [(row_id, "text") for row_id in range(MAX_FOLDERS + 1)]
    with store.latest().draft() as draft:
        for row in rows:
            draft.append("table", pairs(row))
        draft.merge_small_folders()
        assert len(draft.folders("table")) == MAX_FOLDERS // 2 + 1
        assert rows_of(draft["table"]) == rows


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark, pairs):
    outer_scope_df = materialize(pairs((1, "a")), "lasting")
    with scratch_scope(spark):
        (file_path,) = materialize(pairs((2, "b")), "passing").inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in file_path
    assert not Path(file_path.removeprefix("file:")).exists()
    assert rows_of(outer_scope_df) == [(1, "a")]


def test_iterate_retains_only_final_state(spark):
    def is_done(df):
        return df.first().id > 5

    result_df = iterate(
        spark.range(1, 2), lambda df: df.selectExpr("id * 2 AS id"), is_done, "doubled"
    )
    assert rows_of(result_df) == [(8,)]
    assert (
        len(list(Path(urlsplit(result_df.inputFiles()[0]).path).parents[2].iterdir()))
        == 1
    )
