"""Benchmark decontamination with suffix arrays of the training text.

Each task splits its documents into shards, builds a word-level suffix array per shard, and binary-searches it for
every suffix of every benchmark item. Words are compared exactly, and the corpus is never shuffled. A word outside
the benchmark vocabulary can't be part of a match, so it terminates a suffix just like a document boundary.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from cohortlake.functions.expressions import column_map, aliased_columns
from cohortlake.llm.arrays import sizes_to_offsets, is_run_start, concat_ranges
from cohortlake.llm.batches import (
    TEXT_BYTES,
    annotate,
    filter_with_operator,
    temp_column_name,
)
from cohortlake.llm.suffix_array import SENTINEL, SuffixArray
from cohortlake.llm.words import NOT_ALPHANUMERIC, SPANS_TYPE, Words
from cohortlake.sources.scratch import materialize

SHARD_BYTES = 4 * 2**20
BLOCK_BYTES = 32 * 2**20

_COLUMNS = {
    "n_words": "long",
    "n_hit": "long",
    "hits": SPANS_TYPE,
    "item_ids": "array<string>",
    "longest_match": "struct<words: long, start: long, item_id: string, item_start: long>",
}


class _BenchmarkBlock(NamedTuple):
    """A block of benchmark items with dictionary-encoded words, sorted by item id."""

    ids: list[str | None]
    vocabulary: pa.Array
    symbols: np.ndarray
    bounds: np.ndarray

    def owner_of(self, suffixes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, suffixes, side="right") - 1


class _SuffixMatches(NamedTuple):
    """Benchmark suffixes, each with the suffix array range that matches its first ``depth`` words."""

    depth: int
    suffixes: np.ndarray
    low: np.ndarray
    high: np.ndarray


def _search(
    index: SuffixArray, block: _BenchmarkBlock, window: int
) -> Iterator[_SuffixMatches]:
    """Match all benchmark suffixes word by word, yielding at each depth those that have matched a full window."""
    item_lengths = np.diff(block.bounds)
    min_match_lengths = np.repeat(np.minimum(item_lengths, window), item_lengths)
    suffix_lengths = np.repeat(block.bounds[1:], item_lengths) - np.arange(
        len(block.symbols)
    )
    suffixes = np.flatnonzero(suffix_lengths >= min_match_lengths)
    low = np.zeros_like(suffixes)
    high = np.full_like(suffixes, len(index.positions))
    depth = 0
    while len(suffixes):
        occurrences = high - low
        low, high = index.narrow(low, high, depth, block.symbols[suffixes + depth])
        is_active, depth = low < high, depth + 1
        if depth > window:
            # Prune suffixes that occur only as the tail of the previous suffix, since they can't be a longest match.
            is_active[1:] &= (np.diff(suffixes) > 1) | (
                occurrences[1:] > (high - low)[:-1]
            )
        if (is_match := is_active & (min_match_lengths[suffixes] <= depth)).any():
            yield _SuffixMatches(
                depth, suffixes[is_match], low[is_match], high[is_match]
            )
        is_active &= suffix_lengths[suffixes] > depth
        suffixes = suffixes[is_active]
        low = low[is_active]
        high = high[is_active]


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.unique(left << 32 | right)
    return pairs >> 32, pairs & 0xFFFFFFFF


def _match_shard(texts: list[bytes], block: _BenchmarkBlock, window: int) -> tuple:
    words = Words(texts, NOT_ALPHANUMERIC, lower=True)
    symbols = (
        pc.index_in(words.to_arrow(), block.vocabulary).fill_null(SENTINEL).to_numpy()
    )
    index = SuffixArray(np.insert(symbols, words.bounds[1:], SENTINEL))
    text_ends = sizes_to_offsets(words.counts() + 1)[1:]

    match_lengths = np.zeros(len(words), np.int64)
    match_suffixes = np.zeros(len(words), np.int64)
    items_by_text = [set() for _ in texts]
    for matches in _search(index, block, window):
        # Identical benchmark suffixes share a range, so deduplicate ranges before expanding their occurrences.
        lows, first_indices, suffix_range_ids = np.unique(
            matches.low, return_index=True, return_inverse=True
        )
        position_range_ids = np.repeat(
            np.arange(len(lows)), matches.high[first_indices] - lows
        )
        positions = index.positions[concat_ranges(lows, matches.high[first_indices])]
        text_ids = np.searchsorted(text_ends, positions, side="right")
        match_lengths[positions - text_ids], match_suffixes[positions - text_ids] = (
            matches.depth,
            matches.suffixes[first_indices][position_range_ids],
        )
        if matches.depth <= window:
            range_ids, range_items = _distinct_pairs(
                suffix_range_ids, block.owner_of(matches.suffixes)
            )
            offsets = np.searchsorted(range_ids, np.arange(len(lows) + 1)).tolist()
            range_items = range_items.tolist()
            for text_id, range_id in zip(
                *(ids.tolist() for ids in _distinct_pairs(text_ids, position_range_ids))
            ):
                items_by_text[text_id].update(
                    range_items[offsets[range_id] : offsets[range_id + 1]]
                )

    starts = np.flatnonzero(match_lengths)
    hits, n_hit = words.cover(starts, starts + match_lengths[starts])
    item_ids = [
        sorted({block.ids[item] for item in matched_items} - {None})
        for matched_items in items_by_text
    ]
    text_ids, longest_matches = words.owner_of(starts), [None] * len(texts)
    longest_indices = np.lexsort((-match_lengths[starts], text_ids))[
        is_run_start(text_ids)
    ]
    for text_id, start, item in zip(
        text_ids[longest_indices],
        starts[longest_indices],
        block.owner_of(match_suffixes[starts[longest_indices]]),
    ):
        longest_matches[text_id] = (
            match_lengths[start],
            start - words.bounds[text_id],
            block.ids[item],
            match_suffixes[start] - block.bounds[item],
        )
    return words.counts(), n_hit, hits, item_ids, longest_matches


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[_BenchmarkBlock]:
    """Hash-partition the benchmark into blocks of at most ``block_bytes``, excluding each block's largest item."""
    items = benchmark.select(
        *aliased_columns(item_id="CAST(item_id AS STRING)", text=TEXT_BYTES)
    ).distinct()
    num_blocks = 1
    while True:
        partitioned = items.withColumn(
            "block", expr(f"pmod(xxhash64(item_id, text), {num_blocks})")
        )
        block_sizes = partitioned.groupBy("block").agg(
            *aliased_columns(size="sum(length(text) + 16) - max(length(text) + 16)")
        )
        max_size = block_sizes.selectExpr("coalesce(max(size), 0)").first()[0]
        if max_size <= block_bytes:
            break
        num_blocks = num_blocks * max_size // block_bytes + 1
    for block_id in range(num_blocks):
        block = (
            partitioned.filter(f"block = {block_id}")
            .toArrow()
            .sort_by([("item_id", "ascending"), ("text", "ascending")])
        )
        words = Words(block["text"].to_pylist(), NOT_ALPHANUMERIC, lower=True)
        encoded = words.to_arrow().dictionary_encode()
        yield _BenchmarkBlock(
            block["item_id"].to_pylist(),
            encoded.dictionary,
            encoded.indices.to_numpy(),
            words.bounds,
        )


def _match_block(
    docs: DataFrame, block: _BenchmarkBlock, window: int, shard_bytes: int
) -> DataFrame:
    broadcast_block = docs.sparkSession.sparkContext.broadcast(tuple(block))
    schema = ", ".join(f"{name} {data_type}" for name, data_type in _COLUMNS.items())
    return annotate(
        docs,
        lambda texts: _match_shard(
            texts, _BenchmarkBlock(*broadcast_block.value), window
        ),
        schema,
        shard_bytes,
    )


def _merge_block_results(docs: DataFrame, previous_col: str) -> DataFrame:
    """Merge the results of previous blocks, stored in the struct column ``previous_col``, into the current results."""
    hits = f"""aggregate(
        array_sort(concat(hits, {previous_col}.hits)),
        CAST(array() AS {SPANS_TYPE}),
        (spans, span) -> IF(
            span.start <= try_element_at(spans, -1).end,
            array_append(slice(spans, 1, size(spans) - 1), named_struct(
                'start', element_at(spans, -1).start, 'end', greatest(span.end, element_at(spans, -1).end))),
            array_append(spans, span)))"""
    current_key, previous_key = (
        f"(-{m}.words, {m}.start, {m}.item_id)"
        for m in ("longest_match", f"{previous_col}.longest_match")
    )
    merged_columns = column_map(
        hits=hits,
        item_ids=f"array_sort(array_union(item_ids, {previous_col}.item_ids))",
        longest_match=f"IF(n_hit = 0 OR {previous_col}.n_hit > 0 AND {previous_key} < {current_key}, {previous_col}.longest_match, longest_match)",
    )
    n_hit = expr("aggregate(hits, 0L, (total, span) -> total + span.end - span.start)")
    return (
        docs.withColumns(merged_columns).withColumn("n_hit", n_hit).drop(previous_col)
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    *,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Annotate each document with its matches against the benchmark items (``item_id``, ``text``).

    A match is ``window`` consecutive words of an item, or the whole item if it is shorter. Words are runs of
    ASCII alphanumeric and non-ASCII characters, with A-Z lowercased.

    Adds ``n_words``; ``hits``, the matching spans as word offsets; ``n_hit``, their total length; ``item_ids``,
    the distinct matching ids sorted as strings; and ``longest_match``, with its offsets in the document and the
    item, or null for a clean document. Ties are broken by earliest position, then by smallest item id.

    Null and empty texts have no words in either input. Items with a null id match but are omitted from
    ``item_ids``. A benchmark larger than ``block_bytes`` is broadcast and searched one block at a time, with the
    same result.
    """
    blocks = _iter_benchmark_blocks(benchmark, block_bytes)
    annotated = _match_block(docs, next(blocks), window, shard_bytes)
    for block in blocks:
        previous_col = temp_column_name()
        annotated = materialize(
            annotated.withColumn(previous_col, struct(*_COLUMNS)), "contamination"
        )
        annotated = _merge_block_results(
            _match_block(annotated, block, window, shard_bytes), previous_col
        )
    return annotated


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags, leaving the columns unchanged."""
    return filter_with_operator(
        docs, lambda texts: find_contamination(texts, benchmark, window), "n_hit = 0"
    )
