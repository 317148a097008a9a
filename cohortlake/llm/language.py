"""Language identification with a nearest-centroid classifier.

Each text is an L2-normalized TF-IDF vector of hashed character n-grams. Spherical k-means fits several centroids
per language to cover different registers and dialects. The centroid with the highest cosine similarity determines
the language, and the text is rejected if that similarity is too low.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlake.llm.arrays import sizes_to_offsets, unique_counts, offsets_to_group_ids
from cohortlake.llm.batches import (
    TEXT_BYTES,
    annotate,
    iter_chunks,
    filter_with_operator,
    values,
)
from cohortlake.llm.sampling import bounded_sample
from cohortlake.operators.sizing import spread

UNDETERMINED = "und"
SAMPLE_ROWS = 1_000
SAMPLE_BYTES = 4 * 2**20
MAX_CENTROIDS = 1_024
STRICTNESS = 0.5

MAX_NGRAM_LENGTH = 3
_FEATURE_BITS = 16
_NUM_FEATURES = 2**_FEATURE_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class LanguageModel(NamedTuple):
    """A trained classifier. ``centroids`` has one row per feature and one unit-norm column per ``languages`` entry.

    ``breadths`` holds each centroid's effective n-gram count: the number of equally weighted n-grams that would
    have the same spread.
    """

    letters: np.ndarray
    idf: np.ndarray
    centroids: np.ndarray
    breadths: np.ndarray
    languages: list[str]


class _SparseVectors(NamedTuple):
    """Sparse vectors in CSR format. The entries of text ``i`` are at ``bounds[i]:bounds[i + 1]``."""

    bounds: np.ndarray
    features: np.ndarray
    weights: np.ndarray

    def times(self, matrix: np.ndarray) -> np.ndarray:
        rows = (slice(*row_bounds) for row_bounds in pairwise(self.bounds.tolist()))
        return np.array(
            [
                self.weights[row] @ matrix.take(self.features[row], axis=0)
                for row in rows
            ]
        )


def build_letter_table() -> np.ndarray:
    """Map each code point to its lowercase form, or zero for non-letters. Unicode has no letters beyond plane 3."""
    chars = (chr(code_point) for code_point in range(0x40000))
    return np.array(
        [ord(char.lower()[0]) if char.isalpha() else 0 for char in chars], np.uint32
    )


def _count_ngrams(texts: list[bytes], letter_table: np.ndarray) -> _SparseVectors:
    """Count the hashed character n-grams in each text, collapsing runs of non-letters into a single separator."""
    decoded = [text.decode(errors="replace") for text in texts]
    code_points = np.frombuffer(
        "".join(f" {text} " for text in decoded).encode("utf-32-le"), "<u4"
    )
    symbols = letter_table.take(code_points, mode="clip")
    offsets = sizes_to_offsets([len(text) + 2 for text in decoded])
    keep_mask = np.logical_or(symbols, np.roll(symbols, 1))
    keep_mask[offsets[:-1]] = True
    text_keys = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << _FEATURE_BITS, np.diff(offsets)
    )[keep_mask]
    symbols = symbols[keep_mask]
    keys = []
    hashes = np.ones_like(symbols)
    has_letter = np.zeros(len(symbols), bool)
    for shift in range(MAX_NGRAM_LENGTH):
        num_ngrams = len(symbols[shift:])
        hashes = (
            (hashes[:num_ngrams] ^ hashes[:num_ngrams] >> 15) + symbols[shift:]
        ) * _HASH_MULTIPLIER
        has_letter = np.logical_or(has_letter[:num_ngrams], symbols[shift:])
        keys.append(
            (text_keys[shift:] | hashes >> (32 - _FEATURE_BITS))[
                has_letter & (text_keys[shift:] == text_keys[:num_ngrams])
            ]
        )
    keys, counts = unique_counts(np.concatenate(keys))
    return _SparseVectors(
        np.searchsorted(keys >> _FEATURE_BITS, np.arange(len(texts) + 1)),
        keys & (_NUM_FEATURES - 1),
        counts,
    )


def _compute_tfidf_vectors(
    texts: list[bytes], letter_table: np.ndarray, idf: np.ndarray
) -> _SparseVectors:
    bounds, features, counts = _count_ngrams(texts, letter_table)
    # The square root weights the parts of a mixed text by length and stops a few unusual n-grams from dominating.
    weights = np.sqrt(counts.astype(np.float32) * idf[features])
    norms = np.sqrt(
        np.bincount(offsets_to_group_ids(bounds), weights**2, len(texts))
    ).astype(np.float32)
    return _SparseVectors(bounds, features, weights / np.repeat(norms, np.diff(bounds)))


def _compute_idf(docs: DataFrame, letter_table: np.ndarray) -> np.ndarray:
    """Compute the smoothed inverse document frequency of each feature over all of ``docs``."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # The extra final element holds the document count.
        counts = np.zeros(_NUM_FEATURES + 1, np.int64)
        for texts in iter_chunks(
            text for batch in batches for text in values(batch["text"])
        ):
            counts[:-1] += np.bincount(
                _count_ngrams(texts, letter_table).features, minlength=_NUM_FEATURES
            )
            counts[-1] += len(texts)
        indices = np.flatnonzero(counts)
        yield pa.record_batch({"cell": indices, "count": counts[indices]})

    texts = spread(docs, from_bytes=2**20).selectExpr(f"{TEXT_BYTES} AS text")
    partial_counts = texts.mapInArrow(count_doc_frequencies, "cell long, count long")
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    counts = np.ones(_NUM_FEATURES + 1)
    counts[totals["cell"].to_numpy()] += totals["count"].to_numpy()
    return (1 + np.log(counts[-1] / counts[:-1])).astype(np.float32)


def _spherical_kmeans(
    vectors: _SparseVectors, num_clusters: int, iterations: int = 8
) -> np.ndarray:
    """Run spherical k-means from a random partition and return the unit-norm centroids of non-empty clusters."""
    row_ids = offsets_to_group_ids(vectors.bounds)
    assignments = np.arange(len(vectors.bounds) - 1) % num_clusters
    for _ in range(iterations):
        flat_indices = assignments[row_ids] * _NUM_FEATURES + vectors.features
        sums = np.bincount(
            flat_indices, vectors.weights, num_clusters * _NUM_FEATURES
        ).reshape(num_clusters, _NUM_FEATURES)
        sums = sums[sums.any(axis=1)]
        centroids = (sums / np.linalg.norm(sums, axis=1, keepdims=True)).astype(
            np.float32
        )
        if len(centroids) < 2:
            break
        assignments = vectors.times(np.ascontiguousarray(centroids.T)).argmax(axis=1)
    return centroids


def train_language_model(
    docs: DataFrame,
    centroids_per_language: int = 4,
    *,
    max_rows: int = SAMPLE_ROWS,
    max_bytes: int = SAMPLE_BYTES,
) -> LanguageModel:
    """Train the classifier on the ``text`` of rows with a non-null ``lang``.

    Document frequencies are computed over all labelled rows. Each language is then clustered in its own task, on
    a sample of whole texts capped at ``max_rows`` and ``max_bytes``. The model is broadcast, so it is limited to
    ``MAX_CENTROIDS`` centroids.
    """
    labelled = docs.filter("lang IS NOT NULL").select("text", "lang")
    letter_table = build_letter_table()
    if (
        labelled.select("lang").distinct().count() * centroids_per_language
        > MAX_CENTROIDS
    ):
        raise ValueError(
            f"A model holds {MAX_CENTROIDS} centroids. Use fewer languages or fewer centroids for each."
        )
    idf = _compute_idf(labelled, letter_table)

    def fit_centroids(sample: pa.Table) -> pa.Table:
        chunk_vectors = [
            _compute_tfidf_vectors(texts, letter_table, idf)
            for texts in iter_chunks(values(sample.sort_by("draw")["text"]))
        ]
        sizes, features, weights = map(
            np.concatenate,
            zip(*((np.diff(bounds), *rest) for bounds, *rest in chunk_vectors)),
        )
        centroids = _spherical_kmeans(
            _SparseVectors(sizes_to_offsets(sizes), features, weights),
            centroids_per_language,
        )
        serialized = pa.array(
            [centroid.tobytes() for centroid in centroids], pa.binary()
        )
        return pa.table(
            {"lang": sample["stratum"][: len(serialized)], "centroid": serialized}
        )

    sample = bounded_sample(
        labelled, max_rows, max_bytes, stratum="CAST(lang AS STRING)"
    )
    language_centroids = sample.groupBy("stratum").applyInArrow(
        fit_centroids, "lang string, centroid binary"
    )
    table = language_centroids.toArrow().sort_by(
        [("lang", "ascending"), ("centroid", "ascending")]
    )
    centroids = np.frombuffer(
        b"".join(table["centroid"].to_pylist()), np.float32
    ).reshape(-1, _NUM_FEATURES)
    effective_ngram_counts = centroids.sum(axis=1) ** 2
    return LanguageModel(
        letter_table,
        idf,
        np.ascontiguousarray(centroids.T),
        effective_ngram_counts,
        table["lang"].to_pylist(),
    )


def predict(
    texts: list[bytes], model: LanguageModel, strictness: float
) -> tuple[list[str], np.ndarray, np.ndarray]:
    vectors = _compute_tfidf_vectors(texts, model.letters, model.idf)
    ngram_counts = np.diff(vectors.bounds)
    if not model.languages:
        return [UNDETERMINED] * len(texts), np.zeros(len(texts)), ngram_counts == 0
    similarities = vectors.times(model.centroids).astype(np.float64)
    nearest = similarities.argmax(axis=1)
    scores = similarities.max(axis=1).clip(0, 1)
    expected_scores = np.sqrt(ngram_counts / (ngram_counts + model.breadths[nearest]))
    languages = [
        model.languages[centroid] if count else UNDETERMINED
        for centroid, count in zip(nearest, ngram_counts)
    ]
    return languages, scores, scores <= strictness * expected_scores


def identify_language(
    docs: DataFrame, model: LanguageModel, strictness: float = STRICTNESS
) -> DataFrame:
    """Add the predicted language ``lang_pred``, its cosine similarity ``lang_score``, and ``lang_rejected``.

    Short texts are far from every centroid, so the threshold depends on the number of distinct n-grams. A text is
    rejected if its score is at most ``strictness`` times the expected score for that language and n-gram count.
    Ties are broken by language name. Null texts and texts without letters are ``UNDETERMINED``, score 0 and are
    rejected. A model with no languages labels every text ``UNDETERMINED`` but rejects only those without letters.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))
    schema = "lang_pred string, lang_score double, lang_rejected boolean"
    return annotate(
        docs,
        lambda texts: predict(texts, LanguageModel(*broadcast_model.value), strictness),
        schema,
    )


def drop_rejected(
    docs: DataFrame, model: LanguageModel, strictness: float = STRICTNESS
) -> DataFrame:
    """Drop the rows that ``identify_language`` rejects, leaving the columns unchanged."""
    return filter_with_operator(
        docs,
        lambda texts: identify_language(texts, model, strictness),
        "NOT lang_rejected",
    )
