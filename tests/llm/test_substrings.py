from collections import Counter

import pytest

from cohortlake.llm.queries import substring_dedup
from cohortlake.llm.substrings import remove_repeats, profile_repeats
from tests.llm.brute_force import digest, split_on_whitespace, remove_duplicate_spans
from tests.llm.corpora import (
    sort_rows,
    collect_by_id,
    documents,
    numbered,
    make_overlapping_docs,
    make_prose,
    read_rows,
)


@pytest.mark.parametrize(
    ("window", "shortest"), [(13, 4), (13, 1), (8, 2), (3, 4), (20, 3)]
)
def test_dedup_matches_brute_force_across_shards(spark, window, shortest):
    rows = make_overlapping_docs(window, 150)
    actual = remove_repeats(
        documents(spark, rows), window, shortest=shortest, shard_bytes=6_000
    ).collect()
    expected = remove_duplicate_spans(rows, window)
    assert sort_rows(
        (row.doc_id, row.n_words, row.n_removed, split_on_whitespace(row.text))
        for row in actual
    ) == sort_rows(expected)
    assert any(0 < n_removed < n_words for _, n_words, n_removed, _ in expected)


@pytest.mark.parametrize("shard_bytes", [2_000, 30_000])
def test_dedup_with_limited_fan_out_matches_brute_force(spark, shard_bytes):
    rows = make_overlapping_docs(7, 150)
    actual = remove_repeats(
        documents(spark, rows), shard_bytes=shard_bytes, fan_out=1
    ).collect()
    expected = remove_duplicate_spans(rows, 13)
    assert sort_rows(
        (row.doc_id, row.n_words, row.n_removed, split_on_whitespace(row.text))
        for row in actual
    ) == sort_rows(expected)


def test_dedup_preserves_whitespace_and_requested_columns(spark):
    rows = [
        (1, "a b c a b c", "x"),
        (2, " one\ta b c\ntwo\n\nthree a  b c ", "y"),
        (1, "a b c", "z"),
    ]
    docs = documents(spark, rows, "source string").selectExpr("*", "'own' AS removed")
    result_df = remove_repeats(docs, 3, shortest=1, keep=docs.columns).orderBy("source")
    assert [
        (row.text, [tuple(span) for span in row.removed]) for row in result_df.collect()
    ] == [
        ("a b c a b c", []),
        (" one\ttwo\n\nthree ", [(1, 4), (6, 9)]),
        ("a b c", []),
    ]


def test_detects_duplicate_passage_at_end_of_long_text(spark):
    long_text = " ".join(map(str, range(200_000)))
    passage = make_prose(1, 51)
    result_df = remove_repeats(
        numbered(spark, [f"{long_text} {passage}", f"new {passage} words", long_text])
    )
    assert collect_by_id(result_df, "n_removed") == [0, 51, 200_000]


def test_skewed_duplicate_rows_are_distributed_across_shards(spark):
    session = spark.newSession()
    text = make_prose(1, 20)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    result_df = remove_repeats(
        documents(session, [(1, text), *[(2, text)] * 3_000]), shard_bytes=10_000
    )
    rows = result_df.selectExpr("n_removed", "spark_partition_id() AS task").collect()
    assert Counter(row.n_removed for row in rows) == {0: 1, 20: 3_000}
    assert max(Counter(row.task for row in rows).values()) < 1_000


def test_profile_doubles_window_until_no_candidates_remain(spark):
    words = [f"w{i}" for i in range(40)]
    texts = [
        " ".join(words),
        " ".join(words[:20]),
        " ".join(words[30:35]),
        "none of them",
        None,
    ]
    profile = profile_repeats(numbered(spark, texts))
    assert sort_rows(profile.collect()) == sort_rows(
        [(1, 4, 20), (1, 8, 20), (1, 16, 20), (2, 4, 5)]
    )


def test_all_levels_reuse_single_text_shuffle(spark, sample_dirs):
    result_df = substring_dedup(spark, sample_dirs[0.001])
    result_df.collect()
    final_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert final_plan.count("FileScan") == 1


def test_substring_dedup_matches_brute_force(spark, sample_dirs):
    expected = remove_duplicate_spans(
        read_rows(sample_dirs[0.01], "documents", "doc_id", "text"), 13
    )
    actual = substring_dedup(spark, sample_dirs[0.01]).collect()
    assert sort_rows(actual) == sort_rows(
        (*counts, digest(" ".join(remaining_words)))
        for *counts, remaining_words in expected
    )
