"""Size estimates and partitioning heuristics based on the query plan. They trigger no job and never change a result."""

import math

from pyspark.sql import DataFrame

# Approximate minimum split size that Spark assigns to a scan task, regardless of compression ratio.
_MIN_SPLIT_BYTES = 4 * 2**20


def estimate_input_bytes(df: DataFrame) -> float:
    """Estimate a plan's total input size before filtering; infinite unless all sources are files or local relations."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sources = [leaves.apply(index) for index in range(leaves.size())]
    if any(
        source.nodeName() not in ("LogicalRelation", "LocalRelation", "OneRowRelation")
        for source in sources
    ):
        return math.inf
    return sum(int(str(source.computeStats().sizeInBytes())) for source in sources)


def is_plain_scan(df: DataFrame) -> bool:
    """Return whether a plan only filters and projects one file-based table, making it cheap to recompute."""
    node = df._jdf.queryExecution().analyzed()
    while node.nodeName() in ("Project", "Filter"):
        node = node.child()
    return node.nodeName() == "LogicalRelation"


def will_be_broadcast(df: DataFrame) -> bool:
    """Return whether a plan ends in a broadcast hint or its estimated size is within the auto-broadcast threshold."""
    execution = df._jdf.queryExecution()
    node = execution.analyzed()
    while node.nodeName() in ("Project", "Filter"):
        node = node.child()
    if node.nodeName() == "ResolvedHint" and "broadcast" in node.hints().toString():
        return True
    threshold = (
        execution.sparkSession().sessionState().conf().autoBroadcastJoinThreshold()
    )
    return int(str(execution.optimizedPlan().stats().sizeInBytes())) <= threshold


def spread(df: DataFrame, *keys: str, from_bytes: int = 0) -> DataFrame:
    """Repartition ahead of expensive per-row work if the input files are too small to occupy half of the cores.

    Large inputs are returned unchanged, as are those below ``from_bytes``, where a shuffle costs more than it saves.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores, *keys)
        if from_bytes <= estimate_input_bytes(df) < cores * _MIN_SPLIT_BYTES / 2
        else df
    )


def repartition_by_input_size(df: DataFrame, *keys: str, task_bytes: int) -> DataFrame:
    """Repartition by the keys into one partition per ``task_bytes`` of input, so that task size stays bounded.

    AQE sizes partitions by compressed bytes, which greatly underestimates the in-memory size of narrow rows.
    """
    input_bytes = estimate_input_bytes(df)
    cores = df.sparkSession.sparkContext.defaultParallelism
    if not task_bytes < input_bytes < math.inf:
        return df.repartition(*keys)
    return df.repartition(max(cores, math.ceil(input_bytes / task_bytes)), *keys)
