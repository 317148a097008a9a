"""Substring deduplication by level-wise doubling of the window length.

A window of words can be a duplicate only if both of its halves are. Short windows are therefore counted first, and
each subsequent level doubles the length and checks only windows whose halves were both duplicates at the previous one.

Documents are hash-partitioned into shards of bounded size. Each level takes one round trip, in which every shard
queries the hash buckets of ``window_buckets`` to find which of its candidate windows are duplicates. Identical windows
are pre-aggregated along the way, so even a passage shared by a third of the corpus causes no bucket skew.

Pruning levels use 32-bit hashes within a bucket, since a collision only retains an extra candidate. The final level
uses 96 bits within a bucket and identifies the first document that contains each window.
"""

import math
from collections.abc import Sequence
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    expr,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType
from zstandard import ZstdCompressor, ZstdDecompressor

from cohortlake.functions.amounts import total
from cohortlake.functions.expressions import aliased_columns
from cohortlake.llm.arrays import combine_hashes
from cohortlake.llm.batches import TEXT_BYTES, temp_column_name, values
from cohortlake.llm.window_buckets import (
    FAN_OUT,
    DUPLICATE_QUERY,
    FIRST_OCCURRENCE_QUERY,
    HashBuckets,
    BucketQuery,
    Windows,
    find_duplicate_windows,
    unpack,
)
from cohortlake.llm.words import SPANS_TYPE, WHITE_SPACE, Words
from cohortlake.operators.joins import union_by_name
from cohortlake.sources.scratch import materialize

SHARD_BYTES = 8 * 2**20
_RESULT_SCHEMA = f"text string, n_words long, n_removed long, removed {SPANS_TYPE}"
_KEY_SEED = np.uint64(1)
_CHECK_SEED = np.uint64(2)


class _Level(NamedTuple):
    length: int
    answers: DataFrame


def _compress_texts(texts: pa.Array) -> pa.Array:
    return pa.array(map(ZstdCompressor().compress, values(texts)), pa.binary())


class _Shard:
    """The documents of one shard, tokenized into words."""

    def __init__(self, docs: pa.Table):
        self.words = Words(
            list(map(ZstdDecompressor().decompress, values(docs["text"]))), WHITE_SPACE
        )
        self._hashes = self.words.hashes()
        self._doc_ids = docs["doc_id"].cast(pa.int64()).fill_null(0).to_numpy()
        self._room = self.words.remaining() * np.repeat(
            docs["doc_id"].is_valid().to_numpy(), self.words.counts()
        )

    def doc_ids(self, starts: np.ndarray) -> np.ndarray:
        return self._doc_ids[self.words.owner_of(starts)]

    def window_hashes(self, length: int, seed: np.uint64) -> np.ndarray:
        """Hash the window of ``length`` words at each position. Hashes are invalid where it overruns the document."""
        hashes = combine_hashes(self._hashes, seed)
        span = 1
        while span < length:
            step = min(span, length - span)
            hashes = combine_hashes(hashes, np.roll(hashes, -step))
            span = span + step
        return hashes

    def windows(self, starts: np.ndarray, length: int, with_details: bool) -> Windows:
        windows = {"hashes": self.window_hashes(length, _KEY_SEED)[starts]}
        if with_details:
            windows |= {
                "checks": self.window_hashes(length, _CHECK_SEED)[starts],
                "doc_ids": self.doc_ids(starts),
            }
        return windows

    def fits(self, length: int) -> np.ndarray:
        return self._room >= length

    def extensions(
        self, length: int, prev_length: int, duplicates: pa.Table
    ) -> np.ndarray:
        """Return the start positions of windows whose ``prev_length``-word prefix and suffix are both duplicates."""
        is_candidate = _might_be_member(
            self.window_hashes(prev_length, _KEY_SEED), unpack(duplicates, "keys")
        )
        return np.flatnonzero(
            is_candidate
            & np.roll(is_candidate, prev_length - length)
            & self.fits(length)
        )


def _might_be_member(hashes: np.ndarray, members: np.ndarray) -> np.ndarray:
    """Test whether each hash's low 32 bits match a member. False positives are possible, false negatives are not."""
    mask = 2 ** min((16 * len(members)).bit_length(), 28) - 1
    table = np.zeros(mask + 1, bool)
    table[members & mask] = True
    return table[hashes.view(np.int64) & mask]


def _remove_spans(words: Words, text_index: int, spans: list[dict]) -> bytes:
    """Return the text with the given word spans and their trailing whitespace removed."""
    start_word = words.bounds[text_index]
    end_word = words.bounds[text_index + 1]
    text_end = words.text_starts[text_index + 1] - 1
    bounds = (start_word + bound for span in spans for bound in span.values())
    offsets = [
        words.text_starts[text_index],
        *(words.starts[bound] if bound < end_word else text_end for bound in bounds),
        text_end,
    ]
    return b"".join(
        words.data[start:end] for start, end in zip(offsets[::2], offsets[1::2])
    )


def _remove_duplicate_windows(
    docs: pa.Table, first_occurrences: pa.Table, length: int
) -> dict[str, pa.Array | np.ndarray]:
    shard = _Shard(docs)
    check_hashes = shard.window_hashes(length, _CHECK_SEED)
    starts = np.flatnonzero(
        _might_be_member(check_hashes, unpack(first_occurrences, "checks"))
        & shard.fits(length)
    )
    duplicates, _ = find_duplicate_windows(
        check_hashes[starts], shard.doc_ids(starts), first_occurrences
    )
    starts = starts[duplicates]
    spans, num_removed = shard.words.cover(starts, starts + length)
    cleaned_texts = [
        _remove_spans(shard.words, i, text_spans).decode(errors="replace")
        for i, text_spans in enumerate(spans.to_pylist())
    ]
    return {
        "text": pa.array(cleaned_texts),
        "n_words": shard.words.counts(),
        "n_removed": num_removed,
        "removed": spans,
    }


class _ShardedCorpus:
    """Documents grouped into shards. Texts are compressed because every step of a plan reads the same shuffle."""

    def __init__(
        self, docs: DataFrame, keep: Sequence[str], shard_bytes: int, fan_out: int
    ):
        keep = [
            name
            for name in keep
            if name not in ("doc_id", *StructType.fromDDL(_RESULT_SCHEMA).names)
        ]
        docs = docs.select("doc_id", *keep, expr(TEXT_BYTES).alias("text"))
        self._carried = docs.drop("text").schema
        shard_col = temp_column_name()
        hashed = docs.withColumn(shard_col, xxhash64("doc_id", "text"))
        hash_stats = hashed.groupBy(shard_col).agg(
            *aliased_columns(size="sum(length(text) + 16)", copies="count(*)")
        )
        total_bytes, max_duplicate_bytes = hash_stats.selectExpr(
            total("size"), "coalesce(max(size - size / copies), 0)"
        ).first()
        if max_duplicate_bytes > shard_bytes:
            # Identical rows hash to the same shard. Spread them by generated row id, materialized to keep it stable.
            hashed = materialize(
                docs.withColumn(shard_col, xxhash64(monotonically_increasing_id())),
                "numbered",
            )
        num_shards = max(
            math.ceil(total_bytes / shard_bytes),
            docs.sparkSession.sparkContext.defaultParallelism,
        )
        self._buckets = HashBuckets(num_shards, fan_out)
        sharded = hashed.withColumn(shard_col, pmod(shard_col, num_shards))
        self._shards = sharded.withColumn(
            "text", arrow_udf(_compress_texts, "binary")("text")
        ).groupBy(shard_col)

    def _ask(
        self, query: BucketQuery, length: int, prev_level: _Level | None
    ) -> DataFrame:
        """Query the hash buckets for windows that extend ``prev_level``, or for all windows if it is None."""
        buckets = self._buckets
        prev_length = prev_level and prev_level.length

        def build_requests(key: tuple, shard: _Shard, starts: np.ndarray) -> pa.Table:
            return buckets.ask(
                query,
                key[0].as_py(),
                shard.windows(starts, length, bool(query.details)),
            )

        def request_all_windows(key: tuple, docs: pa.Table) -> pa.Table:
            shard = _Shard(docs)
            return build_requests(key, shard, np.flatnonzero(shard.fits(length)))

        def request_candidate_windows(
            key: tuple, docs: pa.Table, duplicates: pa.Table
        ) -> pa.Table:
            shard = _Shard(docs)
            return build_requests(
                key, shard, shard.extensions(length, prev_length, duplicates)
            )

        if prev_level is None:
            requests = self._shards.applyInArrow(
                request_all_windows, buckets.schema(query)
            )
        else:
            cogrouped = self._shards.cogroup(prev_level.answers.groupBy("receiver"))
            requests = cogrouped.applyInArrow(
                request_candidate_windows, buckets.schema(query)
            )
        return buckets.answers(query, requests)

    def repeated(self, length: int, prev_level: _Level | None) -> DataFrame:
        """Return the keys of duplicate windows among the candidates that extend ``prev_level``."""
        return self._ask(DUPLICATE_QUERY, length, prev_level)

    def without_later_copies(self, length: int, prev_level: _Level | None) -> DataFrame:
        """Remove from each document the windows that extend ``prev_level`` and also occur in an earlier document."""
        responses = self._ask(FIRST_OCCURRENCE_QUERY, length, prev_level)
        passthrough_cols = self._carried.names

        def deduplicate_shard(docs: pa.Table, first_occurrences: pa.Table) -> pa.Table:
            return pa.table(
                {name: docs[name] for name in passthrough_cols}
                | _remove_duplicate_windows(docs, first_occurrences, length)
            )

        schema = StructType([*self._carried, *StructType.fromDDL(_RESULT_SCHEMA)])
        return self._shards.cogroup(responses.groupBy("receiver")).applyInArrow(
            deduplicate_shard, schema
        )


def remove_repeats(
    docs: DataFrame,
    window: int = 13,
    *,
    shortest: int = 4,
    keep: Sequence[str] = (),
    shard_bytes: int = SHARD_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. The window length doubles from
    ``shortest``, and the final level overlaps its halves to reach exactly ``window``. Longer windows would not
    remove any additional words.

    Returns one row per input row with ``doc_id``, the ``keep`` columns, the remaining ``text``, ``n_words``,
    ``n_removed`` and the ``removed`` spans as word indices. Other columns are dropped, and null text becomes empty.
    Rows with the same id are not deduplicated against each other, and rows with a null id are excluded from matching.
    ``shard_bytes`` and ``fan_out`` affect only the execution plan, not the result.
    """
    corpus = _ShardedCorpus(docs, keep, shard_bytes, fan_out)
    level = None
    length = shortest
    while length < window:
        level = _Level(length, corpus.repeated(length, level))
        length = 2 * length
    return corpus.without_later_copies(window, level)


def profile_repeats(
    docs: DataFrame, *, shortest: int = 4, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Profile duplicate passage lengths to help choose a window, doubling the length until no candidates remain.

    Returns ``doc_id``, ``window`` and ``n_removed`` wherever ``remove_repeats`` would remove words at that length.
    """
    corpus = _ShardedCorpus(docs, (), shard_bytes, FAN_OUT)
    level = None
    profiles = []
    for length in (shortest << doublings for doublings in count()):
        affected_docs = corpus.without_later_copies(length, level).filter(
            "n_removed > 0"
        )
        profiles.append(
            affected_docs.selectExpr("doc_id", f"{length} AS window", "n_removed")
        )
        level = _Level(
            length, materialize(corpus.repeated(length, level), "repeated-windows")
        )
        if level.answers.isEmpty():
            return union_by_name(profiles)
