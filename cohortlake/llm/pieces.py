"""SentencePiece encoding (streaming Viterbi) and decoding for unigram and BPE models.

The SentencePiece library is only used to parse the model file and apply its normalization rules. Encoding and
decoding both run in the tasks that read the texts, without a shuffle.
"""

import gc
import os
from array import array
from collections.abc import Callable, Iterable
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from cohortlake.llm.arrays import sizes_to_offsets, is_run_start, offsets_to_group_ids
from cohortlake.llm.batches import annotate, values
from cohortlake.llm.viterbi import Lattice

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE = "▁"
_CACHED_STRETCHES = 2**18
_CACHED_STRETCH_SIZE = 48
_ENCODE_BATCH_BYTES = 2**19
_DECODE_BATCH_ROWS = 256


def _separable_bytes(pieces: Iterable[str]) -> np.ndarray:
    """Flag the byte pairs that are safe to split: the second byte starts a character and no piece contains the pair."""
    separable = np.ones((256, 256), bool)
    separable[:, 0x80:0xC0] = False
    for pair in {pair for piece in pieces for pair in pairwise(piece.encode())}:
        separable[pair] = False
    return separable


class Tokenizer:
    """Encoder and decoder for a serialized SentencePiece model."""

    def __init__(self, content: bytes):
        model = sentencepiece_model_pb2.ModelProto.FromString(content)
        trainer = model.trainer_spec
        piece_types = model.SentencePiece
        if (
            trainer.model_type not in (trainer.UNIGRAM, trainer.BPE)
            or trainer.treat_whitespace_as_suffix
        ):
            raise ValueError(
                "Only unigram and BPE models that mark the start of words are supported."
            )
        if any(
            piece.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
            for piece in model.pieces
        ):
            raise ValueError(
                "Models with user-defined or unused pieces aren't supported."
            )

        self._ids = {}
        self._byte_ids = {}
        scores = {}
        surfaces = []
        for piece_id, piece in enumerate(model.pieces):
            if piece.type == piece_types.NORMAL:
                text = piece.piece.replace(_SPACE, " ")
                self._ids[text], scores[text] = piece_id, piece.score
                surfaces.append(text.encode())
            elif piece.type == piece_types.BYTE:
                surfaces.append(bytes.fromhex(piece.piece[3:5]))
                self._byte_ids[surfaces[-1][0]] = piece_id
            else:
                surfaces.append(
                    trainer.unk_surface.encode()
                    if piece.type == piece_types.UNKNOWN
                    else b""
                )
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._normalizer = SentencePieceProcessor(model_proto=content)
        self._unknown_id = self._normalizer.unk_id()
        self._prefix = " " * model.normalizer_spec.add_dummy_prefix
        self._lattice = Lattice(scores, trainer.model_type == trainer.BPE)
        self._separable = _separable_bytes(scores)
        self._known_ids = lru_cache(_CACHED_STRETCHES)(self._packed_ids)

    def _packed_ids(self, text: str) -> bytes:
        ids = array("i")
        for piece in self._lattice.segment(text):
            if piece in self._ids:
                ids.append(self._ids[piece])
            else:
                ids.extend(
                    self._byte_ids.get(byte, self._unknown_id)
                    for byte in piece.encode()
                )
        return ids.tobytes()

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Encode texts as token ids.

        All Viterbi paths converge at boundaries that no piece crosses, so texts are split there and each distinct
        span is tokenized only once.
        """
        normalized = [
            self._normalizer.normalize(text).replace(_SPACE, " ").encode()
            for text in texts
        ]
        data = np.frombuffer(b"".join(normalized), np.uint8)
        bounds = sizes_to_offsets([len(text) for text in normalized])
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._separable[data[:-1], data[1:]]
        is_boundary[bounds] = True
        span_offsets = np.flatnonzero(is_boundary)
        spans = pa.LargeStringArray.from_buffers(
            len(span_offsets) - 1, pa.py_buffer(span_offsets), pa.py_buffer(data)
        )
        spans = spans.dictionary_encode()
        encoded_spans = [
            (
                self._known_ids(span)
                if len(span) <= _CACHED_STRETCH_SIZE
                else self._packed_ids(span)
            )
            for span in spans.dictionary.to_pylist()
        ]
        token_offsets = (
            sizes_to_offsets([len(packed) for packed in encoded_spans])
            // np.dtype(np.int32).itemsize
        )
        ids_by_span = pa.ListArray.from_arrays(
            token_offsets, np.frombuffer(b"".join(encoded_spans), np.int32)
        )
        ids_by_span = ids_by_span.take(spans.indices)
        ids = ids_by_span.flatten().to_numpy()
        bounds = ids_by_span.offsets.to_numpy()[np.searchsorted(span_offsets, bounds)]
        if not self._byte_ids:
            # Without byte fallback, consecutive unknown characters collapse into a single id.
            keep_mask = (ids != self._unknown_id) | is_run_start(
                ids, offsets_to_group_ids(bounds)
            )
            ids = ids[keep_mask]
            bounds = sizes_to_offsets(keep_mask)[bounds]
        return pa.ListArray.from_arrays(bounds, ids)

    def decode(self, token_ids: pa.ListArray) -> list[str]:
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        surfaces = self._surfaces.take(
            np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown_id)
        )
        bounds = sizes_to_offsets(
            pc.list_value_length(token_ids).fill_null(0).to_numpy()
        )
        texts = pc.binary_join(
            pa.LargeListArray.from_arrays(bounds, surfaces),
            pa.scalar(b"", pa.large_binary()),
        )
        return [
            text.decode(errors="replace").removeprefix(self._prefix)
            for text in values(texts)
        ]


def _broadcast_tokenizer(
    spark: SparkSession, model_file: str | None
) -> Callable[[], Tokenizer]:
    """Broadcast the model file and return a function that lazily builds the tokenizer once per worker."""
    content = Path(
        model_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    ).read_bytes()
    Tokenizer(content)
    broadcast_model = spark.sparkContext.broadcast({"content": content})

    def get_tokenizer() -> Tokenizer:
        if "tokenizer" not in broadcast_model.value:
            # A previous job's tokenizer forms a reference cycle with its caches and would otherwise stay in memory.
            gc.collect()
            broadcast_model.value["tokenizer"] = Tokenizer(
                broadcast_model.value["content"]
            )
        return broadcast_model.value["tokenizer"]

    return get_tokenizer


def encode(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """Add ``token_ids``, the SentencePiece ids of the full text, without BOS or EOS tokens.

    Null and empty texts produce no ids. ``model_file`` is read on the driver and defaults to
    ``DEFAULT_MODEL`` in the directory set by the ``TOKENIZER_DIR`` environment variable.
    """
    get_tokenizer = _broadcast_tokenizer(docs.sparkSession, model_file)

    def encode_texts(texts: list[bytes]) -> list[pa.Array]:
        return [
            get_tokenizer().encode([text.decode(errors="replace") for text in texts])
        ]

    return annotate(docs, encode_texts, "token_ids array<int>", _ENCODE_BATCH_BYTES)


def decode(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """Add ``decoded``, the text decoded from ``token_ids``.

    The result is normalized text, with SentencePiece's whitespace marker U+2581 replaced by a space. Null and empty
    lists decode to an empty string, control ids are skipped, and null or out-of-range ids become the unknown token.
    """
    get_tokenizer = _broadcast_tokenizer(docs.sparkSession, model_file)

    def decode_rows(ids: pa.Array) -> pa.Array:
        batches = (
            ids.slice(start, _DECODE_BATCH_ROWS)
            for start in range(0, len(ids), _DECODE_BATCH_ROWS)
        )
        return pa.concat_arrays(
            [pa.array(get_tokenizer().decode(batch), pa.string()) for batch in batches]
        )

    return docs.withColumn(
        "decoded", arrow_udf(decode_rows, "string").asNondeterministic()("token_ids")
    )


def encode_and_verify(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """Like ``encode``, but also add ``n_tokens`` and ``round_trip``, true if the ids decode to the exact input text."""
    get_tokenizer = _broadcast_tokenizer(docs.sparkSession, model_file)

    def encode_and_verify_texts(texts: list[bytes]) -> tuple:
        ids = get_tokenizer().encode([text.decode(errors="replace") for text in texts])
        is_lossless = [
            decoded.encode() == text
            for decoded, text in zip(get_tokenizer().decode(ids), texts)
        ]
        return ids, ids.value_lengths().cast(pa.int64()), is_lossless

    schema = "token_ids array<int>, n_tokens long, round_trip boolean"
    return annotate(docs, encode_and_verify_texts, schema, _ENCODE_BATCH_BYTES)
