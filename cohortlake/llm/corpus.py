"""Access to corpus tables, stored in one directory as ``<name>.parquet``, and to corpus job configuration."""

import logging

from pyspark.sql import DataFrame, SparkSession

from cohortlake.session import configure

log = logging.getLogger(__name__)

SECRET_SETTING = "spark.cohortlake.surrogateSecret"


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``benchmark`` or ``embeddings``."""
    return configure(spark).read.parquet(
        f"{str(corpus_dir).rstrip('/')}/{name}.parquet"
    )


def get_surrogate_secret(spark: SparkSession) -> str:
    """Return the secret key for PII surrogates. If it is unset, the surrogates are only suitable for testing."""
    secret = spark.conf.get(SECRET_SETTING, "")
    if not secret:
        log.warning(
            "%s isn't set, so anyone can test guesses of the data behind the surrogates.",
            SECRET_SETTING,
        )
    return secret
