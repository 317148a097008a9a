import os
from functools import partial
from pathlib import Path

import pytest

from cohortlake.operators.ordered import BLOCK_ROWS_SETTING
from cohortlake.session import configure, start_session
from cohortlake.sources.store import TableStore
from tests.builders import write_folder
from tests.business import build_business
from tests.messy import make_messy_tables


@pytest.fixture(scope="session")
def spark():
    session = start_session(
        # Retry failed tasks once to mimic cluster behaviour.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            # Use Spark's default to match an externally created session.
            "spark.shuffle.accurateBlockSkewedFactor": "-1",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.default.parallelism": "2",
            "spark.driver.memory": "6g",
            # Disable the optimising JIT compiler: its overhead outweighs the gain for thousands of tiny jobs.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def spark_with_tiny_blocks(spark):
    """Return a session that splits even small ordered groups into blocks, to exercise the large-group code path."""
    session = configure(spark.newSession())
    session.conf.set(BLOCK_ROWS_SETTING, "7")
    return session


@pytest.fixture(scope="session")
def sample_dirs():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    root = Path(os.environ["TEST_DATA_DIR"])
    return {scale: str(root / f"sf{scale}") for scale in (0.001, 0.01, 0.1)}


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    return write_folder(tmp_path_factory.mktemp("messy"), make_messy_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_folder(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def business(spark):
    return partial(build_business, spark)


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, tmp_path / "store")
