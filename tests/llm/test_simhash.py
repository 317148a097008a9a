import random

import pytest

from cohortlake.llm.queries import simhash_groups
from cohortlake.llm.simhash import (
    drop_near_duplicates,
    fingerprints,
    group_fingerprints,
    find_near_duplicates,
)
from cohortlake.sources.folder import create_local_df
from tests.llm.brute_force import components, simhash
from tests.llm.corpora import (
    sort_rows,
    documents,
    make_overlapping_docs,
    make_prose,
    read_rows,
)


def test_fingerprints_match_brute_force(spark):
    rows = [
        *make_overlapping_docs(4, 40),
        (0, "One"),
        (0, "two WORDS"),
        (0, "a b c d"),
        (0, "la " * 70_000 + make_prose(1, 50)),
    ]
    actual = fingerprints(documents(spark, rows)).collect()
    assert sort_rows(
        (row.text, row.fingerprint % 2**64) for row in actual
    ) == sort_rows((text, simhash(text)) for _, text in rows)


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4])
def test_groups_match_all_pairs_comparison(spark, distance):
    rng = random.Random(distance)
    values = [0, 2**64 - 1]
    for _ in range(120):
        flip_mask = sum(
            1 << bit for bit in rng.sample([*range(12), 63], rng.randint(0, 5))
        )
        values.append(
            rng.choice(values) ^ flip_mask
            if rng.random() < 0.8
            else rng.getrandbits(64)
        )
    simhashes = dict(
        zip(rng.sample(range(1000), len(values)), (value - 2**63 for value in values))
    )
    result_df = group_fingerprints(
        create_local_df(spark, simhashes.items(), "doc_id long, fingerprint long"),
        distance,
    )
    assert {row.doc_id: row.component_id for row in result_df.collect()} == components(
        simhashes, distance
    )


def test_grouping_handles_nulls_blank_texts_and_duplicate_ids(spark):
    text_a, text_b, text_c = (make_prose(seed, 50) for seed in range(3))
    rows = [
        (5, None),
        (3, " "),
        (9, text_a),
        (9, text_b),
        (8, text_b),
        (8, text_b),
        (None, text_a),
        (None, text_c),
    ]
    actual = (
        find_near_duplicates(documents(spark, rows))
        .select("doc_id", "component_id")
        .collect()
    )
    assert sort_rows(actual) == sort_rows(
        [(5, 3), (3, 3), (9, 9), (9, 8), (8, 8), (8, 8), (None, 9), (None, None)]
    )


def test_dedup_keeps_one_row_per_group_and_preserves_input_columns(spark):
    text = make_prose(1, 80)
    other_text = make_prose(2, 80)
    duplicates = [
        (doc_id, text.upper() if doc_id % 2 else text, "x")
        for doc_id in range(10, 3000)
    ]
    rows = [
        *duplicates,
        duplicates[0],
        (10, other_text, "y"),
        (None, other_text, "z"),
        (None, "alone", "z"),
    ]
    actual = drop_near_duplicates(
        documents(spark, rows, "fingerprint string")
    ).collect()
    assert sort_rows(actual) == sort_rows(
        [duplicates[0], (10, other_text, "y"), (None, "alone", "z")]
    )


def test_simhash_groups_matches_brute_force(spark, sample_dirs):
    simhashes = {
        doc_id: simhash(text)
        for doc_id, text in read_rows(sample_dirs[0.01], "documents", "doc_id", "text")
    }
    expected = [
        (doc_id, f"{simhashes[doc_id]:016x}", root_id)
        for doc_id, root_id in components(simhashes, 2).items()
    ]
    assert sort_rows(simhash_groups(spark, sample_dirs[0.01]).collect()) == sort_rows(
        expected
    )
