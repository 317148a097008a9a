"""Corpus-wide lookups for each shard's windows: whether they are duplicated, and where they first occur.

A shard sends its window hashes to hash buckets, each hash at most twice, and the buckets respond. All data from one
sender to one receiver is packed into a single row. Positions are never shuffled, and nothing depends on partitioning
or row order, so any task can be retried safely.

With millions of shards, each row would hold a single hash, and the bucket of a common window would receive a row
from every shard. In that case, the n shards are split into groups of sqrt(n). Each group has one relay per bucket
range, which merges the group's requests, queries the buckets as a shard would, and forwards the responses.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cohortlake.llm.arrays import is_run_start

# Up to this many shards, rows hold enough hashes that a relay's extra shuffle would cost more than it saves.
FAN_OUT = 2**15

# Dtypes of the shuffled arrays. A key is the low 32 bits of a hash; the high 32 bits determine the bucket.
_PACKED_DTYPES = {
    "hashes": np.uint64,
    "keys": np.uint32,
    "checks": np.uint64,
    "doc_ids": np.int64,
}

Windows = dict[str, np.ndarray]


def _pack(sender: int, receivers: np.ndarray, **arrays: np.ndarray) -> pa.Table:
    """Serialize the arrays into one message per run of equal receivers."""
    run_starts = np.flatnonzero(is_run_start(receivers))
    columns = {
        "receiver": receivers[run_starts].astype(np.int64),
        "sender": np.full(len(run_starts), sender, np.int64),
    }
    for name, array in arrays.items():
        array = array.astype(_PACKED_DTYPES[name])
        offsets = (np.append(run_starts, len(array)) * array.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(array)]
        columns[name] = pa.Array.from_buffers(pa.binary(), len(run_starts), buffers)
    return pa.table(columns)


def unpack(messages: pa.Table, name: str) -> np.ndarray:
    return np.frombuffer(b"".join(messages[name].to_pylist()), _PACKED_DTYPES[name])


def _unpack_senders(messages: pa.Table, name: str) -> np.ndarray:
    """Return the sender of each element of an unpacked array."""
    sizes = (
        pc.binary_length(messages[name]).to_numpy()
        // np.dtype(_PACKED_DTYPES[name]).itemsize
    )
    return np.repeat(messages["sender"].to_numpy(), sizes)


def _message_schema(*array_names: str) -> str:
    return ", ".join(
        ["receiver long", "sender long", *(f"{name} binary" for name in array_names)]
    )


def _keep_two_per_hash(hashes: np.ndarray) -> Windows:
    """Sort the hashes and keep at most two occurrences of each."""
    hashes = np.sort(hashes)
    is_first = is_run_start(hashes)
    return {"hashes": hashes[is_first | np.roll(is_first, -1)]}


def _resolve_duplicates(bucket: int, questions: pa.Table) -> pa.Table:
    """Respond to each sender with those of its keys that the bucket received more than once."""
    entries = np.sort(
        unpack(questions, "keys").astype(np.int64) << 32
        | _unpack_senders(questions, "keys")
    )
    is_first = is_run_start(entries >> 32)
    entries = entries[~(is_first & np.roll(is_first, -1)) & is_run_start(entries)]
    by_sender = np.sort(entries << 32 | (entries >> 32) & 0xFFFFFFFF)
    return _pack(bucket, by_sender >> 32, keys=by_sender)


def _relay_duplicates(relay: int, questions: pa.Table, answers: pa.Table) -> pa.Table:
    keys = unpack(questions, "hashes").astype(_PACKED_DTYPES["keys"])
    shards = _unpack_senders(questions, "hashes")
    is_duplicate = np.isin(keys, unpack(answers, "keys")) & is_run_start(shards, keys)
    return _pack(relay, shards[is_duplicate], keys=keys[is_duplicate])


def _keep_min_max_doc_ids(
    hashes: np.ndarray, checks: np.ndarray, doc_ids: np.ndarray
) -> Windows:
    """Keep the minimum document id of each window, and the maximum if it differs."""
    windows = pa.table({"hash": hashes, "check": checks, "id": doc_ids})
    windows = windows.group_by(["hash", "check"], use_threads=False).aggregate(
        [("id", "min"), ("id", "max")]
    )
    windows = windows.take(np.argsort(windows["hash"].to_numpy()))
    ids = np.stack([windows["id_min"].to_numpy(), windows["id_max"].to_numpy()], axis=1)
    rows, cols = np.nonzero((ids != ids[:, :1]) | [True, False])
    hashes = windows["hash"].to_numpy()[rows]
    checks = windows["check"].to_numpy()[rows]
    return {"hashes": hashes, "checks": checks, "doc_ids": ids[rows, cols]}


def _resolve_first_occurrences(bucket: int, questions: pa.Table) -> pa.Table:
    """Respond to each sender with the first document id of every window it reported in a later document."""
    keys, checks, doc_ids = (
        unpack(questions, name) for name in ("keys", "checks", "doc_ids")
    )
    order = np.lexsort((keys, checks))
    is_group_start = is_run_start(checks[order], keys[order])
    first_ids = np.empty_like(doc_ids)
    first_ids[order] = np.minimum.reduceat(
        doc_ids[order], np.flatnonzero(is_group_start)
    )[np.cumsum(is_group_start) - 1]
    is_later = doc_ids > first_ids
    return _pack(
        bucket,
        _unpack_senders(questions, "keys")[is_later],
        checks=checks[is_later],
        doc_ids=first_ids[is_later],
    )


def find_duplicate_windows(
    checks: np.ndarray, doc_ids: np.ndarray, answers: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the windows that also occur in an earlier document, and the first document id of each.

    ``answers`` holds the responses to ``FIRST_OCCURRENCE_QUERY``.
    """
    answer_indices = (
        pc.index_in(pa.array(checks), pa.array(unpack(answers, "checks")))
        .fill_null(-1)
        .to_numpy()
    )
    matched = np.flatnonzero(answer_indices >= 0)
    first_ids = unpack(answers, "doc_ids")[answer_indices[matched]]
    is_later = first_ids < doc_ids[matched]
    return matched[is_later], first_ids[is_later]


def _relay_first_occurrences(
    relay: int, questions: pa.Table, answers: pa.Table
) -> pa.Table:
    checks = unpack(questions, "checks")
    duplicates, first_ids = find_duplicate_windows(
        checks, unpack(questions, "doc_ids"), answers
    )
    return _pack(
        relay,
        _unpack_senders(questions, "checks")[duplicates],
        checks=checks[duplicates],
        doc_ids=first_ids,
    )


class BucketQuery(NamedTuple):
    """A query definition: the arrays sent with the hashes, those returned, and the sender, bucket and relay steps."""

    details: tuple[str, ...]
    reply: tuple[str, ...]
    condense: Callable[..., Windows]
    answer: Callable[[int, pa.Table], pa.Table]
    pass_on: Callable[[int, pa.Table, pa.Table], pa.Table]


DUPLICATE_QUERY = BucketQuery(
    (), ("keys",), _keep_two_per_hash, _resolve_duplicates, _relay_duplicates
)
FIRST_OCCURRENCE_QUERY = BucketQuery(
    ("checks", "doc_ids"),
    ("checks", "doc_ids"),
    _keep_min_max_doc_ids,
    _resolve_first_occurrences,
    _relay_first_occurrences,
)


class HashBuckets:
    """Routes queries to as many hash buckets as there are shards, via relays if ``shards`` exceeds ``fan_out``."""

    def __init__(self, shards: int, fan_out: int = FAN_OUT):
        self._count = shards
        self._team = math.ceil(math.sqrt(shards)) if shards > fan_out else None

    def _bucket_of(self, hashes: np.ndarray) -> np.ndarray:
        """Range-partition the hashes by their high 32 bits, so bucket ids follow hash order."""
        return ((hashes >> np.uint64(32)) * np.uint64(self._count)) >> np.uint64(32)

    def _to_buckets(
        self, sender: int, hashes: np.ndarray, **payload: np.ndarray
    ) -> pa.Table:
        return _pack(sender, self._bucket_of(hashes), keys=hashes, **payload)

    def schema(self, query: BucketQuery) -> str:
        """Return the schema of the request rows that ``ask`` produces."""
        return _message_schema("hashes" if self._team else "keys", *query.details)

    def ask(self, query: BucketQuery, shard: int, windows: Windows) -> pa.Table:
        """Build a shard's requests within its task. ``windows`` holds ``hashes`` and the ``query.details`` arrays."""
        windows = query.condense(**windows)
        if not self._team:
            return self._to_buckets(shard, **windows)
        first_relay = shard - shard % self._team
        return _pack(
            shard,
            first_relay + self._bucket_of(windows["hashes"]) // self._team,
            **windows,
        )

    def answers(self, query: BucketQuery, requests: DataFrame) -> DataFrame:
        """Return the responses to the requests of all shards. Each row's ``receiver`` is a shard id."""

        def merge_requests(relay: tuple, questions: pa.Table) -> pa.Table:
            windows = {
                name: unpack(questions, name) for name in ("hashes", *query.details)
            }
            return self._to_buckets(relay[0].as_py(), **query.condense(**windows))

        def resolve_requests(bucket: tuple, questions: pa.Table) -> pa.Table:
            return query.answer(bucket[0].as_py(), questions)

        def forward_responses(
            relay: tuple, questions: pa.Table, answers: pa.Table
        ) -> pa.Table:
            return query.pass_on(relay[0].as_py(), questions, answers)

        by_receiver = requests.groupBy("receiver")
        response_schema = _message_schema(*query.reply)
        if not self._team:
            return by_receiver.applyInArrow(resolve_requests, response_schema)
        merged = by_receiver.applyInArrow(
            merge_requests, _message_schema("keys", *query.details)
        )
        responses = merged.groupBy("receiver").applyInArrow(
            resolve_requests, response_schema
        )
        return by_receiver.cogroup(responses.groupBy("receiver")).applyInArrow(
            forward_responses, response_schema
        )
