"""Near-duplicate detection using SimHash and meet-in-the-middle ball hashing.

Two fingerprints differ in at most ``r`` bits if and only if their Hamming balls of half that radius intersect.
Each distinct fingerprint is exploded into all variants in its ball, so a single shuffle by variant co-locates all
near-duplicate pairs. Fingerprints are deduplicated first, which caps each variant's group at the ball size
regardless of data skew.
"""

from itertools import combinations, islice, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit
from xxhash import xxh64_intdigest

from cohortlake.functions.expressions import column_map, aliased_columns
from cohortlake.llm.batches import annotate, temp_column_name
from cohortlake.operators.components import connected_components
from cohortlake.operators.joins import lookup_join
from cohortlake.sources.scratch import materialize

SEED = 42
_SHINGLE_BATCH_SIZE = 2**15


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash, where a bit is set if it is set in over half of the text's shingle hashes."""
    words = text.lower().split()
    shifted = [
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    ]
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return int(np.packbits(2 * bit_counts > num_shingles).view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add a ``fingerprint`` column: the SimHash over the XXH64 shingle hashes of the ASCII-lowercased text.

    A text shorter than one shingle is treated as a single shingle. A text with no words has fingerprint zero.
    """
    return annotate(
        docs,
        lambda texts: [[compute_simhash(text, shingle_words) for text in texts]],
        "fingerprint long",
    )


def _hamming_ball_masks(radius: int) -> np.ndarray:
    """Return all 64-bit masks with at most ``radius`` bits set."""
    flips = (
        bits for count in range(radius + 1) for bits in combinations(range(64), count)
    )
    return np.array([sum(1 << bit for bit in bits) for bits in flips], np.uint64).view(
        np.int64
    )


def find_near_duplicate_edges(
    fingerprint_df: DataFrame, max_distance: int
) -> DataFrame:
    """Return verified edges (``fingerprint``, ``hub``) connecting all distinct fingerprints within ``max_distance``.

    Instead of being linked pairwise, fingerprints that share a variant are linked to its hub, the fingerprint nearest
    to that variant. Two near duplicates share a midpoint variant whose hub is within ``max_distance`` of both, so
    connectivity is preserved.
    """
    variants = fingerprint_df.select(
        "fingerprint",
        explode(lit(_hamming_ball_masks((max_distance + 1) // 2))).alias("mask"),
    )
    variants = variants.selectExpr("fingerprint ^ mask AS variant", "mask")
    nearest_mask = "first(mask) OVER (PARTITION BY variant ORDER BY bit_count(mask), mask ROWS UNBOUNDED PRECEDING)"
    pairs = variants.select(
        *aliased_columns(fingerprint="variant ^ mask", hub=f"variant ^ {nearest_mask}")
    )
    return pairs.filter(
        f"bit_count(fingerprint ^ hub) BETWEEN 1 AND {max_distance}"
    ).distinct()


def _min_per_component(
    fingerprint_df: DataFrame, column: str, max_distance: int
) -> DataFrame:
    """Return each distinct ``fingerprint`` with ``least``, the minimum of ``column`` over its connected component."""
    nodes = materialize(
        fingerprint_df.groupBy("fingerprint").agg(F.min(column).alias("own")),
        "fingerprints",
    )
    # Repartition explicitly: each narrow row explodes into a full Hamming ball, so file size underestimates the work.
    num_partitions = int(
        fingerprint_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    edges = find_near_duplicate_edges(
        nodes.select("fingerprint").repartition(num_partitions, "fingerprint"),
        max_distance,
    )
    nodes = lookup_join(
        nodes,
        connected_components(edges).withColumnRenamed("node", "fingerprint"),
        "fingerprint",
    )
    nodes = materialize(
        nodes.withColumns(column_map(component="coalesce(component, fingerprint)")),
        "components",
    )
    component_mins = nodes.groupBy("component").agg(*aliased_columns(least="min(own)"))
    return lookup_join(nodes, component_mins, "component").select(
        "fingerprint", "least"
    )


def group_fingerprints(fingerprint_df: DataFrame, max_distance: int = 2) -> DataFrame:
    """Add ``component_id``, the connected component's minimum id, to materialized (``doc_id``, ``fingerprint``) rows."""
    groups = _min_per_component(
        fingerprint_df, "doc_id", max_distance
    ).withColumnRenamed("least", "component_id")
    return lookup_join(fingerprint_df, groups, "fingerprint")


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row, dropping all other columns.

    Matching uses only the text, so rows with the same id may be in different components. ``component_id`` is null if
    all ids in the component are null. Null and empty texts have fingerprint zero and are matched like any other text.
    Each fingerprint expands to 65 variants for distances up to 2, and to 2,081 for distances up to 4.
    """
    fingerprint_df = fingerprints(docs.select("doc_id", "text"), shingle_words).drop(
        "text"
    )
    return group_fingerprints(materialize(fingerprint_df, "fingerprints"), max_distance)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` component, preserving all columns.

    The row with the smallest id is kept, nulls last. Ties are broken by a hash of the text, then arbitrarily.
    """
    key_col = temp_column_name()
    rank_col = temp_column_name()
    # Match the key type read back from Parquet, since a cast in the join would cause an extra shuffle.
    key_type = "struct<lacks_id: boolean, doc_id: bigint, text_hash: bigint>"
    keyed = docs.withColumn(
        key_col, expr("struct(doc_id IS NULL, doc_id, xxhash64(text))").cast(key_type)
    )
    fingerprint_df = materialize(
        fingerprints(keyed.select(key_col, "text"), shingle_words).drop("text"),
        "fingerprints",
    )
    canonical_keys = (
        _min_per_component(fingerprint_df, key_col, max_distance)
        .select(col("least").alias(key_col))
        .distinct()
    )
    ranked = keyed.withColumn(
        rank_col, expr(f"row_number() OVER (PARTITION BY {key_col} ORDER BY doc_id)")
    )
    # Avoid a semi join: Catalyst would push it below the window, so the two could not share one shuffle of the text.
    return (
        ranked.filter(f"{rank_col} = 1")
        .join(canonical_keys, key_col)
        .drop(key_col, rank_col)
    )
