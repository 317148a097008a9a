"""Spark session configuration required for correct results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

REQUIRED_SETTINGS = {
    # All day, month and quarter boundaries are in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Monetary sums must fail on overflow rather than wrap around or return null.
    "spark.sql.ansi.enabled": "true",
    # Treat JSON with duplicate keys as valid and keep the last value.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Lookup joins rely on AQE to split skewed partitions, even if that adds a shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# These can't be changed in a running application. Results don't depend on them.
STARTUP_SETTINGS = {
    # Lets AQE detect skew at any partition count, so lookup joins don't need an extra pass to find hot keys.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Jobs run the same stages for seven tables, so they can reuse compiled code from the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required settings to an existing session."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    return spark


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a configured session. If ``master`` is omitted, use the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("cohortlake").config(
        map=STARTUP_SETTINGS | dict(settings or {})
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())
