from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from cohortlake.llm.arrays import mix_hashes
from cohortlake.llm.window_buckets import (
    DUPLICATE_QUERY,
    FIRST_OCCURRENCE_QUERY,
    HashBuckets,
    unpack,
)

SHARDS = 100
OWN_WINDOWS = 200
COMMON = np.uint64(2**63 + 7)


def _make_requests(buckets: HashBuckets, query) -> pa.Table:
    """Build requests where shard ``i`` holds document ``i``: unique windows plus many copies of one shared window."""
    requests = []
    for shard in range(SHARDS):
        unique_hashes = mix_hashes(
            np.arange(OWN_WINDOWS, dtype=np.uint64) + np.uint64(shard * OWN_WINDOWS)
        )
        hashes = np.append(unique_hashes, np.full(50, COMMON))
        details = (
            {"checks": hashes, "doc_ids": np.full(len(hashes), shard)}
            if query.details
            else {}
        )
        requests.append(buckets.ask(query, shard, {"hashes": hashes, **details}))
    return pa.concat_tables(requests)


def _collect_responses(spark, buckets: HashBuckets, query) -> pa.Table:
    requests_df = spark.createDataFrame(
        _make_requests(buckets, query), buckets.schema(query)
    )
    return buckets.answers(query, requests_df).toArrow()


def _unpack_by_shard(responses: pa.Table, column: str) -> list[list[int]]:
    return [
        unpack(responses.filter(pc.field("receiver") == shard), column).tolist()
        for shard in range(SHARDS)
    ]


@pytest.mark.parametrize("fan_out", [SHARDS, SHARDS - 1])
def test_reports_only_shared_window_once_per_shard(spark, fan_out):
    buckets = HashBuckets(SHARDS, fan_out)
    assert (
        _unpack_by_shard(_collect_responses(spark, buckets, DUPLICATE_QUERY), "keys")
        == [[7]] * SHARDS
    )
    assert _unpack_by_shard(
        _collect_responses(spark, buckets, FIRST_OCCURRENCE_QUERY), "doc_ids"
    ) == [[], *[[0]] * (SHARDS - 1)]


def test_relays_reduce_row_count_and_balance_receivers():
    direct, relayed = (
        _make_requests(HashBuckets(SHARDS, fan_out), DUPLICATE_QUERY)
        for fan_out in (SHARDS, 1)
    )
    assert len(direct) > 8_000
    assert Counter(relayed["receiver"].to_pylist()) == dict.fromkeys(range(SHARDS), 10)


@pytest.mark.parametrize(("fan_out", "copies"), [(SHARDS, 2 * SHARDS), (1, 2 * 10)])
def test_bucket_receives_two_copies_of_shared_window_per_shard_group(
    spark, fan_out, copies
):
    def count_copies(bucket: int, requests: pa.Table) -> pa.Table:
        copy_count.add(int((unpack(requests, "keys") == 7).sum()))
        return DUPLICATE_QUERY.answer(bucket, requests)

    copy_count = spark.sparkContext.accumulator(0)
    _collect_responses(
        spark,
        HashBuckets(SHARDS, fan_out),
        DUPLICATE_QUERY._replace(answer=count_copies),
    )
    assert copy_count.value == copies
