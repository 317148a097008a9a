import math
import os
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from cohortlake.llm.pieces import DEFAULT_MODEL, Tokenizer, decode, encode_and_verify
from cohortlake.llm.queries import sentencepiece_round_trip
from cohortlake.llm.viterbi import Lattice
from cohortlake.sources.folder import create_local_df
from tests.llm.corpora import collect_by_id, numbered, make_prose, read_rows

FRAGMENTS = st.sampled_from(
    [
        " ",
        "   ",
        "\n",
        "the",
        "tion",
        "in",
        "e",
        "r",
        "s",
        "--",
        "=",
        "<s>",
        "▁",
        "日本",
        "🦜",
    ]
)
TEXTS = st.lists(FRAGMENTS | st.text(max_size=4), max_size=60).map("".join)
SCORES = {
    "a": -2.0,
    "b": -2.5,
    "ab": -3.0,
    "ba": -3.25,
    "aba": -4.0,
    "bbb": -4.5,
    "abab": -6.5,
}


@pytest.fixture(scope="module")
def bpe_model() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()


@pytest.fixture(scope="module", params=["bpe", "unigram", "unigram without bytes"])
def both_tokenizers(request, bpe_model):
    """Return our tokenizer and SentencePiece's. Unigram models reuse the BPE vocabulary with synthetic scores."""
    model = sentencepiece_model_pb2.ModelProto.FromString(bpe_model)
    if request.param != "bpe":
        model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
        for piece_id, piece in enumerate(model.pieces):
            piece.score = -round(16 * math.log(piece_id + 1)) / 16
    if request.param == "unigram without bytes":
        model.trainer_spec.byte_fallback = False
        del model.pieces[3:259]
    model_bytes = model.SerializeToString()
    return Tokenizer(model_bytes), SentencePieceProcessor(model_proto=model_bytes)


def _best_segmentation_score(text: str) -> float:
    totals = (
        score + _best_segmentation_score(text[len(piece) :])
        for piece, score in SCORES.items()
        if text.startswith(piece)
    )
    return max(totals, default=0)


@given(st.text("ab", max_size=16))
def test_viterbi_finds_optimal_segmentation(text):
    path = list(Lattice(SCORES, is_bpe=False).segment(text))
    assert "".join(path) == text and sum(
        SCORES[piece] for piece in path
    ) == _best_segmentation_score(text)


@pytest.mark.parametrize("is_bpe", [False, True])
def test_segment_streams_pieces_with_bounded_lookahead(is_bpe):
    text = "abaabbbabbaab" * 500
    characters, emitted_chars = iter(text), 0
    for piece in Lattice(SCORES, is_bpe).segment(characters):
        assert len(text) - characters.__length_hint__() - emitted_chars < 30
        emitted_chars += len(piece)


@settings(max_examples=400, deadline=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=3))
def test_encode_and_decode_match_sentencepiece(both_tokenizers, texts):
    tokenizer, reference = both_tokenizers
    ids = tokenizer.encode(texts)
    assert ids.to_pylist() == reference.encode(texts)
    assert tokenizer.decode(ids) == [reference.decode(row) for row in ids.to_pylist()]


def test_round_trip_of_edge_case_and_long_texts(spark, bpe_model):
    texts = [
        None,
        "",
        " ",
        "  two\t\r\n\x00 🦜 ",
        make_prose(1, 30_000).replace(" ", ""),
        " " * 5000 + "-" * 5000,
        "a▁b",
    ]
    rows = encode_and_verify(numbered(spark, texts)).orderBy("doc_id").collect()
    expected = SentencePieceProcessor(model_proto=bpe_model).encode(
        [text or "" for text in texts]
    )
    assert [row.token_ids for row in rows] == expected
    assert [row.round_trip for row in rows] == [True] * 6 + [False]


def test_decode_handles_null_and_invalid_token_ids(spark):
    id_lists = [None, [], [1, 272, 2], [272, None], [272, 99_999], [3 + 0xFF]]
    df = create_local_df(
        spark, enumerate(id_lists), "doc_id long, token_ids array<int>"
    )
    assert collect_by_id(decode(df), "decoded") == [
        "",
        "",
        "the",
        "the ⁇ ",
        "the ⁇ ",
        "�",
    ]


def test_round_trip_query_matches_sentencepiece(spark, sample_dirs, bpe_model):
    reference = SentencePieceProcessor(model_proto=bpe_model)
    texts = dict(read_rows(sample_dirs[0.01], "documents", "doc_id", "text"))
    rows = sentencepiece_round_trip(spark, sample_dirs[0.01]).toArrow().to_pylist()
    assert {row["doc_id"]: row["token_ids"] for row in rows} == dict(
        zip(texts, reference.encode([*texts.values()]))
    )
    assert all(
        row["round_trip"] and row["n_tokens"] == len(row["token_ids"]) for row in rows
    )
