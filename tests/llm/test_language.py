from collections import Counter

import numpy as np
import pytest

from cohortlake.llm.corpus import read_table
from cohortlake.llm.language import (
    drop_rejected,
    identify_language,
    train_language_model,
)
from cohortlake.llm.queries import language_predictions
from tests.llm.corpora import (
    SYLLABLES,
    sort_rows,
    collect_by_id,
    documents,
    numbered,
    make_prose,
    read_rows,
)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, make_prose(seed, 30 + seed, lang), lang)
        for seed in range(40)
        for lang in SYLLABLES
    ]
    rows += [(None, None, "aa"), (1, "12345", "dd"), (2, "unlabelled", None)]
    return train_language_model(documents(spark, rows, "lang string"))


def _predict_languages(docs, model) -> list[tuple]:
    return [
        (row.lang_pred, row.lang_rejected)
        for row in identify_language(docs, model).orderBy("doc_id").collect()
    ]


def test_each_language_has_multiple_unit_norm_centroids(model):
    assert Counter(model.languages) == dict.fromkeys(SYLLABLES, 4)
    assert np.linalg.norm(model.centroids, axis=0) == pytest.approx(1, abs=1e-4)


@pytest.mark.parametrize("words", [2, 40, 100_000])
def test_identifies_language_at_any_text_length(spark, model, words):
    docs = numbered(spark, [make_prose(99, words, lang).upper() for lang in SYLLABLES])
    assert _predict_languages(docs, model) == [(lang, False) for lang in SYLLABLES]


def test_rejects_unknown_languages_and_marks_non_alphabetic_texts_undetermined(
    spark, model
):
    unknown_texts = [
        "Сегодня хорошая погода, и мы идём гулять.",
        "今日は天気が良いです。",
        "qxw kkqy wwxq yyqk xqqw",
    ]
    predictions = _predict_languages(
        numbered(spark, [*unknown_texts, "12 + 34 = ² Ⅳ", "", None]), model
    )
    assert all(lang in SYLLABLES and rejected for lang, rejected in predictions[:3])
    assert predictions[3:] == [("und", True)] * 3


def test_score_is_independent_of_adjacent_rows(spark, model):
    texts = [make_prose(1, 9), "", make_prose(2, 9, "bb"), "x", make_prose(1, 9)]
    scores = collect_by_id(
        identify_language(numbered(spark, texts).coalesce(1), model), "lang_score"
    )
    assert scores[0] == pytest.approx(scores[4])


def test_multiple_centroids_separate_scripts_within_language(spark):
    rows = [
        (seed, make_prose(seed, 200, "aa" if seed % 5 else "cc"), "mixed")
        for seed in range(60)
    ]
    docs = documents(spark, rows, "lang string")
    minority_docs = numbered(spark, [make_prose(99, 200, "cc")])
    score_k1, score_k4 = (
        identify_language(minority_docs, train_language_model(docs, k))
        .first()
        .lang_score
        for k in (1, 4)
    )
    assert score_k1 < 0.6 < 0.85 < score_k4


def test_too_many_languages_raises_before_broadcast(spark):
    with pytest.raises(ValueError, match="1024 centroids"):
        train_language_model(
            spark.range(300).selectExpr("'text' AS text", "string(id) AS lang")
        )


def test_drops_only_non_alphabetic_texts_without_labels(spark):
    docs = documents(
        spark,
        [(1, "words", None, "own"), (2, "123", None, "own")],
        "lang string, lang_pred string",
    )
    assert sort_rows(drop_rejected(docs, train_language_model(docs)).collect()) == [
        (1, "words", None, "own")
    ]


def test_identifies_held_out_languages_and_keeps_high_quality_documents(
    spark, sample_dirs
):
    true_langs = dict(read_rows(sample_dirs[0.1], "documents", "doc_id", "lang"))
    high_quality_ids = {
        doc_id
        for doc_id, quality in read_rows(
            sample_dirs[0.1], "labels", "doc_id", "quality"
        )
        if quality
    }
    rows = language_predictions(spark, sample_dirs[0.1]).collect()
    assert (
        np.mean(
            [row.lang_pred == true_langs[row.doc_id] for row in rows if row.held_out]
        )
        > 0.99
    )
    assert not [
        row.doc_id for row in rows if row.rejected and row.doc_id in high_quality_ids
    ]


def test_held_out_language_labels_do_not_leak(spark, sample_dirs, tmp_path):
    mask_expr = "IF(crc32(string(doc_id)) % 4 = 2, 'xx', lang) AS lang"
    docs = read_table(spark, sample_dirs[0.001], "documents")
    docs.selectExpr("doc_id", "text", mask_expr).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual, expected = (
        language_predictions(spark, folder).collect()
        for folder in (tmp_path, sample_dirs[0.001])
    )
    assert sort_rows(actual) == sort_rows(expected)
