"""End-to-end CLI tests, from source tables to the dashboard snapshot."""

import shutil

from cohortlake.cli import available_queries, main
from cohortlake.sources.folder import Folder
from tests.comparison import assert_same_table, run_sql


def test_lists_queries_and_writes_query_output(spark, sample_dirs, tmp_path, capsys):
    assert main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(available_queries())
    assert (
        main(
            [
                "query",
                "conform_plans",
                f"--tables={sample_dirs[0.001]}",
                f"--output={tmp_path}/plans",
            ]
        )
        == 0
    )
    assert_same_table(
        spark.read.parquet(f"{tmp_path}/plans").toArrow(),
        run_sql("conform_plans", sample_dirs[0.001]),
    )
