import inspect
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from cohortlake.llm import queries
from cohortlake.llm.corpus import read_table
from cohortlake.sources.folder import create_local_df
from tests.llm.corpora import sort_rows, documents, make_prose

QUERIES = [
    query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__ and not name.startswith("_")
]
# Output and intermediate column names used by the operators.
CONFLICTING_COLUMNS = (
    "score held_out label draw stratum row fingerprint component_id n_words n_hit hits secrets spans quality toxicity "
    "lang_pred lang_rejected surrogates pattern row_id kind entity token_ids decoded point rank query_id block"
).split()

BENCHMARK_ITEM = make_prose(500, 30, "bb")
# The email address is synthetic test data.
DIRTY_DOCS = [
    (100, make_prose(1, 200), "aa"),
    (101, make_prose(2, 3000) + " one more", "aa"),
    (102, make_prose(2, 3000), None),
    (103, f"{make_prose(103, 50, 'bb')} {BENCHMARK_ITEM}", "bb"),
    (104, f"{make_prose(104, 80)} jo@example.org", "aa"),
    (105, "Сегодня хорошая погода, и мы идём гулять.", None),
    (106, "12345", "aa"),
    (107, "", "aa"),
    (108, None, None),
    (109, make_prose(109, 60_000), "aa"),
    (110, make_prose(110, 90), "aa"),
    (110, make_prose(110, 90), "aa"),
    (None, make_prose(111, 90), "aa"),
]
CLEAN_DOCS = [
    (seed, make_prose(seed, 200, lang), lang)
    for seed, lang in enumerate(["bb", "aa", "cc"] * 8)
]


def _write_corpus(spark, folder, filter_expr: str) -> str:
    rows = [
        (*row, None, row[1] and len(row[1]) or None) for row in CLEAN_DOCS + DIRTY_DOCS
    ]
    labels = [
        (doc_id, len(text or "") % 2, None if lang == "bb" else 1)
        for doc_id, text, lang in CLEAN_DOCS + DIRTY_DOCS
    ]
    vectors = [(0, [0.5, 0.25]), (1, [0.5, 0.25]), (2, None), (None, [1.0, 1.0])]
    tables = {
        "documents": documents(spark, rows, "lang string, source string, n_chars long"),
        "benchmark": create_local_df(
            spark,
            [(1, BENCHMARK_ITEM), (1, BENCHMARK_ITEM), (None, None)],
            "item_id long, text string",
        ),
        "labels": create_local_df(spark, labels, "doc_id long, quality int, toxic int"),
        "embeddings": create_local_df(
            spark, vectors, "vec_id long, embedding array<float>"
        ),
    }
    for name, df in tables.items():
        extra_columns = {
            column: lit("own")
            for column in [*CONFLICTING_COLUMNS, "a.b c"]
            if column not in df.columns
        }
        df.withColumns(extra_columns).filter(filter_expr).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory):
    return _write_corpus(spark, tmp_path_factory.mktemp("odd"), "true")


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    return _write_corpus(spark, tmp_path_factory.mktemp("empty"), "false")


@pytest.mark.parametrize("query", QUERIES)
def test_query_handles_edge_case_rows_and_conflicting_columns(spark, odd_corpus, query):
    rows = query(spark, odd_corpus).collect()
    expected = (
        [(0,)]
        if query is queries.nearest_vectors
        else [row[:1] for row in CLEAN_DOCS + DIRTY_DOCS]
    )
    assert sort_rows(row[:1] for row in rows) == sort_rows(expected)
    assert not any("own" in tuple(row) for row in rows)


@pytest.mark.parametrize("query", [*QUERIES, corpus_pipeline.run])
def test_empty_tables_return_empty_results(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("language_id", [105, 106, 107, 108]),
        ("simhash_near_dedup", [100, 102, 108, 110]),
        ("decontamination", [103]),
        ("pii", []),
    ],
)
def test_stage_drops_only_expected_rows_and_preserves_columns(
    spark, odd_corpus, name, dropped
):
    docs = read_table(spark, odd_corpus, "documents")
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, odd_corpus)
    rows = result_df.collect()
    assert result_df.dtypes == docs.dtypes and all(
        set(row[5:]) == {"own"} for row in rows
    )
    assert sort_rows([*(row[:1] for row in rows), *zip(dropped)]) == sort_rows(
        row[:1] for row in CLEAN_DOCS + DIRTY_DOCS
    )


@pytest.fixture(scope="module")
def tokens(spark, odd_corpus):
    return corpus_pipeline.run(spark, odd_corpus)


def test_scratch_dir_retains_only_final_stage_output(tokens):
    scratch_dir = Path(urlparse(tokens.inputFiles()[0]).path).parents[2]
    assert [folder.name.partition("-")[0] for folder in scratch_dir.iterdir()] == [
        "sentencepiece"
    ]


def test_tokenized_output_reflects_all_stages(tokens):
    rows = tokens.collect()
    assert sort_rows(row[:1] for row in rows) == sort_rows(
        zip([*range(len(CLEAN_DOCS)), 101, 104, 109, 110, None])
    )
    assert all(
        row.round_trip
        and row.n_chars == len(row.text)
        and "jo@example.org" not in row.text
        for row in rows
    )
