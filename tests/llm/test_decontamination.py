import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cohortlake.llm.decontamination import decontaminate, find_contamination
from cohortlake.llm.queries import benchmark_contamination
from cohortlake.llm.suffix_array import SENTINEL, SuffixArray
from cohortlake.sources.folder import create_local_df
from tests.llm.brute_force import (
    contamination,
    digest,
    longest_overlap,
    split_normalized_words,
)
from tests.llm.corpora import (
    sort_rows,
    collect_by_id,
    documents,
    numbered,
    make_overlapping_docs,
    make_prose,
    read_rows,
)


def _make_benchmark(spark, items):
    return create_local_df(spark, items, "item_id long, text string")


@given(st.lists(st.integers(SENTINEL, 2), max_size=80))
def test_suffixes_are_sorted(symbols):
    symbols = [*symbols, SENTINEL]
    positions = SuffixArray(np.array(symbols)).positions.tolist()
    suffixes = [symbols[start : symbols.index(SENTINEL, start)] for start in positions]
    assert suffixes == sorted(suffixes)
    assert sorted(positions) == [
        start for start, symbol in enumerate(symbols) if symbol != SENTINEL
    ]


@pytest.mark.parametrize("block_bytes", [10**6, 1_500])
def test_find_contamination_matches_brute_force(spark, block_bytes):
    rows = make_overlapping_docs(3, 130)
    items = [(i + 7, text) for i, (_, text) in enumerate(rows[:8])]
    items += [
        items[0],
        (9, "B, é"),
        (100, "1 1"),
        (None, "日本 日本 x"),
        (101, None),
        (102, " .. "),
    ]
    size_options = {"shard_bytes": 9_000, "block_bytes": block_bytes}
    actual = find_contamination(
        documents(spark, rows), _make_benchmark(spark, items), **size_options
    ).collect()
    hit_positions = [
        [position for span in row.hits for position in range(*span)] for row in actual
    ]
    summary = [
        (row.doc_id, row.n_words, positions, row.item_ids)
        for row, positions in zip(actual, hit_positions)
    ]
    assert sort_rows(summary) == sort_rows(contamination(rows, items, 10))
    assert [row.n_hit for row in actual] == [
        len(positions) for positions in hit_positions
    ]
    for row in actual:
        length, start, item_id, item_start = row.longest_match or (0, 0, None, 0)
        matched_items = [
            split_normalized_words(text)
            for other_id, text in items
            if str(other_id) == str(item_id)
        ]
        assert length == longest_overlap(row.text, items, 10)
        assert split_normalized_words(row.text)[start : start + length] in [
            words[item_start:][:length] for words in matched_items
        ]


def test_matches_do_not_cross_document_or_item_boundaries(spark):
    docs = numbered(spark, ["x a b", "c x", "c d e", "A-b,C"])
    result_df = find_contamination(
        docs.coalesce(1), _make_benchmark(spark, [(1, "a b c"), (2, "d e f")]), window=3
    )
    assert collect_by_id(result_df, "n_hit") == [0, 0, 0, 3]


def test_searches_long_periodic_texts_without_truncation(spark):
    item = make_prose(5, 400)
    docs = numbered(spark, ["la " * 100_000 + item])
    row = find_contamination(
        docs, _make_benchmark(spark, [(1, item), (2, "la " * 12)])
    ).first()
    assert (row.n_hit, row.item_ids, tuple(row.longest_match)) == (
        100_400,
        ["1", "2"],
        (400, 100_000, "1", 0),
    )


def test_decontaminate_preserves_clean_rows_and_input_columns(spark):
    rows = [
        (1, "the answer is forty-two", 5),
        (2, "clean", 6),
        (2, "clean", 6),
        (None, None, None),
    ]
    docs = documents(spark, rows, "n_hit int")
    assert sort_rows(
        decontaminate(docs, _make_benchmark(spark, [(1, "Forty two")])).collect()
    ) == sort_rows(rows[1:])
    assert sort_rows(
        decontaminate(docs, _make_benchmark(spark, [])).collect()
    ) == sort_rows(rows)


def test_benchmark_contamination_matches_brute_force(spark, sample_dirs):
    folder = sample_dirs[0.01]
    docs = read_rows(folder, "documents", "doc_id", "text")
    items = read_rows(folder, "benchmark", "item_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            len(hit_positions),
            len(item_ids),
            digest(",".join(item_ids)),
            bool(hit_positions),
        )
        for doc_id, n_words, hit_positions, item_ids in contamination(docs, items, 10)
    ]
    assert sort_rows(
        row[:6] for row in benchmark_contamination(spark, folder).collect()
    ) == sort_rows(expected)
    assert any(row[-1] for row in expected)
