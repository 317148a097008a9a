"""Exact top-k inner-product search over a bit-sliced index.

The index is a table of blocks of a few thousand vectors. Queries are also packed into blocks, and blocks are
grouped into stripes. An equi-join pairs every query stripe with every index stripe, so nothing is broadcast and no
task holds more than one stripe. Each block emits only its local top ``k`` rows per query, which Spark ranks globally.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cohortlake.functions.expressions import column_map, aliased_columns
from cohortlake.llm.bitslices import (
    read,
    to_bitmap,
    to_slices,
    select_top_k_rows,
    weighted_sums,
)
from cohortlake.sources.scratch import materialize

BLOCK_ROWS = 4_096
BLOCK_QUERIES = 512
STRIPE_BLOCKS = 16
_TILES_PER_CORE = 4
# Small enough for the bitmaps of one query batch to fit in the CPU cache.
_QUERY_BATCH_SIZE = 16


def quantize(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and ``point``, the ``embedding`` with each component multiplied by ``scale`` and floored.

    Drops rows with a null id, a null vector, or a null or non-finite component.
    """
    is_valid = "vec_id IS NOT NULL AND forall(embedding, x -> abs(CAST(x AS DOUBLE)) < double('inf'))"
    point = f"transform(embedding, x -> floor({scale} * CAST(x AS DOUBLE)))"
    return vectors.filter(is_valid).select(
        *aliased_columns(vec_id="CAST(vec_id AS BIGINT)", point=point)
    )


def _to_padded_matrix(points: pa.ListArray, min_width: int = 1) -> np.ndarray:
    """Convert the points to matrix rows, right-padding shorter ones with zeros."""
    sizes = pc.list_value_length(points).to_numpy()
    matrix = np.zeros((len(points), sizes.max(initial=min_width)), np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = points.flatten().to_numpy()
    return matrix


def build_index(points: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Build and materialize the index, with one row per block.

    A block holds its sorted ``vec_ids``, each dimension's range, and bit slices of the offsets from the minimum.
    """

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), block_rows):
                block = batch.slice(start, block_rows).sort_by("vec_id")
                matrix = _to_padded_matrix(block["point"])
                mins = matrix.min(axis=0)
                maxs = matrix.max(axis=0)
                slices = to_slices((matrix - mins).view(np.uint64)).tobytes()
                ids = block["vec_id"].to_numpy()
                yield pa.record_batch(
                    {
                        "vec_ids": [ids],
                        "least": [mins],
                        "most": [maxs],
                        "slices": [slices],
                    }
                )

    schema = "vec_ids array<long>, least array<long>, most array<long>, slices binary"
    return materialize(
        points.select("vec_id", "point").mapInArrow(to_blocks, schema), "bit-slices"
    )


def _search_block(block: pa.StructScalar, k: int) -> Iterator[pa.RecordBatch]:
    vec_ids, mins, maxs = (
        block[name].values.to_numpy() for name in ("vec_ids", "least", "most")
    )
    slices = np.frombuffer(block["slices"].as_py(), "<u8").reshape(
        -1, len(mins), math.ceil(len(vec_ids) / 64)
    )
    query_ids, points = block["queries"].values.flatten()
    query_ids = query_ids.to_numpy()
    all_weights = _to_padded_matrix(points, len(mins))[:, : len(mins)]
    if (
        np.abs(all_weights, dtype=float) @ np.abs([mins, maxs], dtype=float).max(axis=0)
    ).max() >= 2.0**63:
        raise OverflowError(
            "Inner products may not fit 64 bits. Quantise the vectors with a smaller scale."
        )
    all_ones = np.uint64(2 ** len(slices) - 1).view(np.int64)
    for start in range(0, len(query_ids), _QUERY_BATCH_SIZE):
        ids = query_ids[start : start + _QUERY_BATCH_SIZE]
        weights = all_weights[start : start + _QUERY_BATCH_SIZE]
        sums = weighted_sums(slices, weights)
        query_indices, row_indices = select_top_k_rows(
            sums, to_bitmap(vec_ids != ids[:, None]), k
        )
        score_offsets = (weights * (mins + all_ones * (weights < 0))).sum(axis=1)
        scores = read(sums, query_indices, row_indices) + score_offsets[query_indices]
        yield pa.record_batch(
            {
                "query_id": ids[query_indices],
                "vec_id": vec_ids[row_indices],
                "score": scores,
            }
        )


def _choose_stripe_count(num_blocks: int, target_stripes: int) -> int:
    """Return the number of stripes to split the blocks into.

    Each stripe replicates the other side of the join, so stripes are filled unless ``target_stripes`` requires more.
    """
    return max(math.ceil(num_blocks / STRIPE_BLOCKS), min(num_blocks, target_stripes))


def top_k(
    index: DataFrame, queries: DataFrame, k: int, block_queries: int = BLOCK_QUERIES
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for the ``k`` largest inner products per query.

    Ties go to the smaller id, and rows with the query's own id are excluded. Duplicate index rows are ranked
    separately. Queries are deduplicated, and those with the same id share one ranking. Missing trailing components
    are treated as zero. The result is empty if either input is. Fails if an inner product could overflow 64 bits.
    """
    queries = queries.select("vec_id", "point").distinct()
    num_query_blocks = max(math.ceil(queries.count() / block_queries), 1)
    num_index_blocks = max(index.count(), 1)
    num_cores = index.sparkSession.sparkContext.defaultParallelism
    num_stripes = _choose_stripe_count(num_index_blocks, num_cores)
    num_query_stripes = _choose_stripe_count(
        num_query_blocks, math.ceil(_TILES_PER_CORE * num_cores / num_stripes)
    )

    explode_range = "explode(sequence(0, {} - 1))".format
    query_blocks = queries.groupBy(
        *aliased_columns(query_block=f"pmod(hash(vec_id, point), {num_query_blocks})")
    )
    query_blocks = query_blocks.agg(
        *aliased_columns(queries="collect_list(struct(vec_id, point))")
    )
    query_blocks = query_blocks.withColumns(
        column_map(
            query_stripe=f"query_block % {num_query_stripes}",
            stripe=explode_range(num_stripes),
        )
    )
    index_blocks = index.withColumns(
        column_map(stripe=f"pmod(hash(vec_ids, least), {num_stripes})")
    )
    index_blocks = index_blocks.withColumns(
        column_map(query_stripe=explode_range(num_query_stripes))
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_struct_array():
                yield pa.concat_batches(list(_search_block(block, k)))

    tiles = index_blocks.join(query_blocks.hint("merge"), ["query_stripe", "stripe"])
    candidates = tiles.mapInArrow(search, "query_id long, vec_id long, score long")
    ranked = candidates.withColumns(
        column_map(
            rank="row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)"
        )
    )
    return ranked.filter(f"rank <= {k}").select("query_id", "rank", "vec_id", "score")
