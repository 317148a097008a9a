import random
import shutil
from zlib import crc32

import numpy as np
import pytest

from cohortlake.llm import quality, toxicity
from cohortlake.llm.corpus import read_table
from cohortlake.llm.queries import quality_scores, toxicity_scores
from cohortlake.llm.sampling import bounded_sample, sample_labelled_docs
from cohortlake.sources.folder import create_local_df
from tests.llm.corpora import (
    sort_rows,
    collect_by_id,
    documents,
    numbered,
    make_prose,
    read_rows,
)

CLASSIFIERS = [
    (quality_scores, "quality", 2, 4, 0.7),
    (toxicity_scores, "toxic", 0, 5, 0.5),
]
JUNK = "BUY!! NOW!! $$$ " * 16


def _make_text_with_phrase(seed: int, n_words: int, phrase: str) -> bytes:
    words = make_prose(seed, n_words).split()
    words.insert(random.Random(seed).randrange(n_words), phrase)
    return " ".join(words).encode()


@pytest.mark.parametrize(
    ("query", "label", "remainder", "folds", "threshold"), CLASSIFIERS
)
def test_classifies_held_out_documents_accurately(
    spark, sample_dirs, query, label, remainder, folds, threshold
):
    true_labels = dict(read_rows(sample_dirs[0.1], "labels", "doc_id", label))
    rows = query(spark, sample_dirs[0.1]).collect()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % folds == remainder)
        for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
        for row in rows
    )
    for value in (0, 1):
        is_correct = [
            row.predicted == value
            for row in rows
            if row.held_out and true_labels.get(row.doc_id) == value
        ]
        assert np.mean(is_correct) > 0.88


@pytest.mark.parametrize(
    ("query", "label", "remainder", "folds", "threshold"), CLASSIFIERS
)
def test_held_out_labels_do_not_leak(
    spark, sample_dirs, tmp_path, query, label, remainder, folds, threshold
):
    folder = sample_dirs[0.001]
    shutil.copyfile(f"{folder}/documents.parquet", tmp_path / "documents.parquet")
    flip_expr = f"IF(crc32(string(doc_id)) % {folds} = {remainder}, 1 - {label}, {label}) AS {label}"
    read_table(spark, folder, "labels").selectExpr("doc_id", flip_expr).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert sort_rows(query(spark, tmp_path).collect()) == sort_rows(
        query(spark, folder).collect()
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    rows = [
        (doc_id, "copy" if doc_id % 2 else f"text {doc_id:05}", f"s{doc_id % 3}")
        for doc_id in range(900)
    ]
    docs = documents(spark, rows, "source string")
    sample = bounded_sample(docs, 20, 10**6, stratum="source").collect()
    assert len(sample) == len({(row.stratum, bytes(row.text)) for row in sample}) == 60
    assert sort_rows(
        bounded_sample(docs.repartition(7), 20, 10**6, stratum="source").collect()
    ) == sort_rows(sample)
    assert (
        90
        < sum(len(row.text) for row in bounded_sample(docs, 1000, 100).collect())
        <= 100
    )


def test_ignores_null_labels_and_averages_duplicates(spark):
    docs = documents(
        spark,
        [(1, "a", 9), (1, "a", 9), (2, None, 9), (3, "c", 9), (None, "d", 9)],
        "label int",
    )
    labels = create_local_df(
        spark,
        [(1, 1), (1, 0), (2, 1), (3, None), (None, 1), (4, 1)],
        "doc_id long, label int",
    )
    assert sort_rows(
        sample_labelled_docs(docs, labels, 10, 1000).select("text", "label").collect()
    ) == [(b"", 1.0), (b"a", 0.5)]


def test_attention_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    labels = np.array([1.0, 0.0, 0.5])
    model = {
        name: rng.normal(0, 0.4, values.shape)
        for name, values in quality.fit_attention([], []).items()
    }
    bags = quality.build_bags(
        [make_prose(1, 200).encode(), _make_text_with_phrase(2, 100, JUNK), b""]
    )

    def compute_loss(name: str, step: np.ndarray) -> float:
        scores = quality.forward(model | {name: model[name] + step}, bags).scores
        return -np.mean(labels * np.log(scores) + (1 - labels) * np.log(1 - scores))

    for name, gradient in quality.gradients(model, bags, labels).items():
        step = rng.normal(0, 1e-6, gradient.shape)
        assert (
            compute_loss(name, step) - compute_loss(name, -step)
        ) / 2 == pytest.approx((gradient * step).sum(), rel=1e-4)


def test_attention_locates_single_low_quality_passage(spark):
    texts = [
        _make_text_with_phrase(seed, 100 + 5 * seed, "fine" if seed % 2 else JUNK)
        for seed in range(200)
    ]
    model = quality.fit_attention(texts, [seed % 2 for seed in range(200)])
    docs = numbered(
        spark,
        [
            f"{make_prose(900, 480)} {JUNK} {make_prose(901, 480)}",
            make_prose(902, 1008),
        ],
    )
    spam_row, clean_row = quality.score_quality(docs, model).orderBy("doc_id").collect()
    assert (
        spam_row.quality < 0.1 and clean_row.quality > 0.9 and spam_row.n_passages == 21
    )
    assert (
        spam_row.key_passage[:2] == (480, 528) and spam_row.key_passage.attention > 0.5
    )


@pytest.mark.parametrize("gap", ["", "{}"])
def test_ftrl_learns_word_order_with_sparse_model(spark, gap):
    # The synthetic insult is non-toxic in reverse order, so only a bigram or skip-gram separates the classes.
    def make_example(seed: int, n_words: int = 60) -> bytes:
        return _make_text_with_phrase(
            seed,
            n_words,
            ("you {} turnip" if seed % 2 else "turnip {} you").format(gap.format(seed)),
        )

    model = toxicity.fit_ftrl(
        [make_example(seed) for seed in range(600)], [seed % 2 for seed in range(600)]
    )
    texts = [
        make_example(1001).upper(),
        make_example(1002),
        make_example(1003, 100_000),
        make_example(1004, 100_000),
    ]
    texts += [b"you", b"turnip", b""]
    scored_df = toxicity.score_toxicity(
        numbered(spark, [text.decode() for text in texts]).coalesce(1), model
    )
    scores = collect_by_id(scored_df, "toxicity")
    assert [score > 0.5 for score in scores[:4]] == [True, False, True, False]
    assert scores[4] == scores[5] == scores[6]
    assert len(model.features) < 100


def test_toxicity_ignores_non_ascii_case_and_punctuation():
    texts = [
        _make_text_with_phrase(seed, 60, "rübe" if seed % 2 else "")
        for seed in range(200)
    ]
    model = toxicity.fit_ftrl(texts, [seed % 2 for seed in range(200)])
    plain_score, obfuscated_score = toxicity.predict(
        ["rübe".encode(), "«RÜBE»…".encode()], model
    )
    assert plain_score == obfuscated_score > 0.9


def test_scores_default_to_one_half_without_labels(spark):
    docs = numbered(spark, ["some text", "", None])
    labels = create_local_df(spark, [], "doc_id long, label int")
    assert (
        collect_by_id(
            quality.score_quality(docs, quality.train_quality(docs, labels)), "quality"
        )
        == [0.5] * 3
    )
    assert (
        collect_by_id(
            toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels)),
            "toxicity",
        )
        == [0.5] * 3
    )
