"""Salting of hot join keys, for sessions where adaptive query execution (AQE) can't split skewed partitions.

Above 2,000 shuffle partitions, Spark reports only an average size for most shuffle blocks, unless the application
was started with ``spark.shuffle.accurateBlockSkewedFactor``. This hides the skew from AQE.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortlake.functions.expressions import aliased_columns

# Keys are counted in this many hash buckets per partition, so that few other keys collide with a hot key.
_BUCKETS_PER_PARTITION = 32
# A bucket is hot if it has more than this many times the rows of an average partition.
_SKEW_FACTOR = 4
_MIN_ROWS_PER_SALT = 100


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalesces them."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def can_aqe_detect_skew(spark: SparkSession) -> bool:
    """Return whether AQE is enabled and has accurate enough shuffle statistics to detect skewed partitions."""
    if spark.conf.get("spark.sql.adaptive.enabled") != "true":
        return False
    if float(spark.conf.get("spark.shuffle.accurateBlockSkewedFactor", "-1")) > 0:
        return True
    return get_shuffle_partitions(spark) <= int(
        spark.conf.get("spark.shuffle.minNumPartitionsToHighlyCompress", "2000")
    )


def salt_hot_keys(
    left_df: DataFrame, right_df: DataFrame, join_keys: Sequence[str], salt_col: str
) -> tuple[DataFrame, DataFrame] | None:
    """Return both sides with ``salt_col`` added as an extra join key, or None if no key is hot.

    This scans the join keys of ``left_df`` once. A hot key gets one salt value per average-sized partition that it
    would fill. Each of its rows in ``left_df`` is assigned one value, and its row in ``right_df`` is replicated for
    every value, which grows ``right_df`` by a few percent at most.
    """
    num_partitions = get_shuffle_partitions(left_df.sparkSession)
    cast_keys = ", ".join(
        f"try_cast({key} AS {left_df.schema[key].dataType.simpleString()})"
        for key in join_keys
    )
    bucket_expr = (
        f"pmod(xxhash64({cast_keys}), {_BUCKETS_PER_PARTITION * num_partitions})"
    )
    avg_rows_expr = f"greatest(sum(count) OVER (PARTITION BY true) / {num_partitions}, {_MIN_ROWS_PER_SALT})"
    counts_df = left_df.groupBy(*aliased_columns(bucket=bucket_expr)).count()
    hot_buckets = (
        counts_df.select(
            "bucket", *aliased_columns(salts=f"ceil(count / {avg_rows_expr})")
        )
        .filter(f"salts > {_SKEW_FACTOR}")
        .collect()
    )
    if not hot_buckets:
        return None
    num_salts_expr = f"coalesce(try_element_at(map({', '.join(f'{row.bucket}L, {row.salts}' for row in hot_buckets)}), {bucket_expr}), 1)"
    # Salt by partition id: a retried task reads the same rows, so unlike a random salt, this routes them the same way.
    return (
        left_df.selectExpr(
            "*", f"pmod(spark_partition_id(), {num_salts_expr}) AS {salt_col}"
        ),
        right_df.selectExpr(
            "*", f"explode(sequence(0, {num_salts_expr} - 1)) AS {salt_col}"
        ),
    )
