"""Tests for the generic DataFrame operators, checked against brute-force results."""

from collections import defaultdict
from hashlib import sha256
from random import Random

import pytest

from cohortlake.operators.components import connected_components
from cohortlake.operators.fingerprint import fingerprint
from cohortlake.operators.joins import lookup_join, filter_new_records
from cohortlake.operators.levels import aggregate
from cohortlake.operators.ordered import (
    nearest_non_null,
    running_max,
    running_min,
    running_sum,
    with_following,
    with_preceding,
)
from cohortlake.operators.ranking import first_per_key, flag_superseded
from cohortlake.operators.sizing import estimate_input_bytes
from cohortlake.sources.folder import create_local_df
from tests.comparison import rows_of


@pytest.mark.parametrize("session", ["spark", "spark_with_tiny_blocks"])
@pytest.mark.parametrize("scan", [with_preceding, with_following])
def test_running_aggregates_match_brute_force(request, session, scan):
    rng = Random(3)
    rows = [
        (
            row_id,
            rng.choice(["hot", "hot", None, f"k{row_id % 40}"]),
            rng.choice([None, 1, 2]),
            rng.choice([None, None, -4, 9, 2]),
        )
        for row_id in range(400)
    ]
    expected, values_by_key = [], defaultdict(list)
    for row_id, key, _, value in sorted(
        rows, key=lambda row: (row[2] or 0, row[0]), reverse=scan is with_following
    ):
        values = values_by_key[key]
        expected.append(
            (
                row_id,
                *(
                    (sum(values), max(values), min(values), values[-1])
                    if values
                    else [None] * 4
                ),
            )
        )
        if value is not None:
            values.append(value)

    result_df = scan(
        create_local_df(
            request.getfixturevalue(session),
            rows,
            "id INT, key STRING, step INT, value INT",
        ),
        "key",
        ["step", "id"],
        total=running_sum("value"),
        high=running_max("value"),
        low=running_min("value"),
        closest=nearest_non_null("value"),
    )
    assert rows_of(result_df, "id", "total", "high", "low", "closest") == sorted(
        expected
    )


def test_connected_components_handles_shuffled_chain_star_and_cycle(spark):
    chain = Random(5).sample(range(1000, 1200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((99, leaf) for leaf in range(10, 60)),
        (1, 2),
        (2, 3),
        (3, 1),
        (3, 1),
        (7, 7),
        (8, None),
    ]
    expected = {
        node: min(component)
        for component in (chain, [99, *range(10, 60)], [1, 2, 3])
        for node in component
        if node != min(component)
    }
    assert rows_of(
        connected_components(create_local_df(spark, edges, "one BIGINT, other BIGINT"))
    ) == sorted(expected.items())


def test_first_per_key_and_flag_superseded_rank_rows_within_each_key(spark):
    df = create_local_df(
        spark,
        [("a", 1), ("a", 3), ("b", 2), (None, 1), (None, 2)],
        "key STRING, rank INT",
    )
    assert rows_of(first_per_key(df, ["key"], "rank DESC")) == [
        ("a", 3),
        ("b", 2),
        (None, 2),
    ]
    assert rows_of(
        flag_superseded(df, "key", "rank", "lost", row_id="rank").filter("lost")
    ) == [("a", 1, True)]


def test_lookup_join_keeps_all_rows_and_filter_new_records_drops_existing_keys(spark):
    df = create_local_df(spark, [(1,), (1,), (2,), (None,)], "key INT")
    lookup_df = create_local_df(
        spark, [(1, "one"), (3, "three")], "key INT, name STRING"
    )
    assert rows_of(lookup_join(df, lookup_df, "key")) == [
        (1, "one"),
        (1, "one"),
        (2, None),
        (None, None),
    ]
    assert rows_of(filter_new_records(df, lookup_df, "key")) == [(2,), (None,)]


def test_aggregate_always_returns_grand_total_distinct_from_null_group(spark):
    df = create_local_df(spark, [("x", 1), (None, 2)], "kind STRING, amount INT")
    levels = {"total": [], "kind": ["kind"]}
    assert rows_of(aggregate(df, levels, amount="sum(amount)")) == [
        ("kind", "x", 1),
        ("kind", None, 2),
        ("total", None, 3),
    ]
    assert rows_of(aggregate(df.filter("false"), levels, found="count(amount)")) == [
        ("total", None, 0)
    ]


def test_fingerprint_ignores_row_order_but_detects_content_changes(spark):
    def compute_digest(*rows, num_partitions=1):
        return fingerprint(
            create_local_df(spark, rows, "one STRING, other STRING").repartition(
                num_partitions
            )
        ).digest

    first, second = ("a", None), ("b", "c")
    assert compute_digest(first, second) == compute_digest(
        second, first, num_partitions=3
    )
    digests = [
        compute_digest(first, second),
        compute_digest(("a", ""), second),
        compute_digest((None, "a"), second),
        compute_digest(first, ("c", "b")),
        compute_digest(first, ("bc", "")),
        compute_digest(first, first, second),
        compute_digest(first, second, second),
        compute_digest(),
    ]
    assert len(set(digests)) == len(digests)


def test_fingerprint_uses_exact_sums_of_row_hashes(spark):
    df = spark.range(1_000)
    hashes = rows_of(
        df, *(f"xxhash64({seed}, id, false) AS hash_{seed}" for seed in (1, 2))
    )
    summary = ":".join(map(str, [1_000, *map(sum, zip(*hashes))]))
    assert fingerprint(df) == (1_000, sha256(summary.encode()).hexdigest()[:32])


def test_source_of_unknown_size_is_estimated_as_very_large(spark):
    known_size_df = create_local_df(spark, [(1,)], "id BIGINT")
    assert estimate_input_bytes(known_size_df) < 100
    assert estimate_input_bytes(known_size_df.union(spark.range(1))) > 2**60
