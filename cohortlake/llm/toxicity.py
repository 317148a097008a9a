"""Toxicity scoring with FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

See McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013). Every feature has its own learning
rate, and L1 regularization keeps a weight at exactly zero until its accumulated gradient exceeds the penalty,
so the model is sparse and cheap to broadcast.
"""

import re
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from cohortlake.llm.arrays import combine_hashes, unique_counts, sigmoid
from cohortlake.llm.batches import annotate, iter_chunks
from cohortlake.llm.sampling import fit_on_sample, sample_labelled_docs
from cohortlake.llm.words import NOT_ALPHANUMERIC, Words

SAMPLE_ROWS = 16_000
SAMPLE_BYTES = 48 * 2**20

FEATURE_BITS = 22
# Each word is hashed both in full and as a prefix (stem) of this size, so that inflected forms share a feature.
STEM_BYTES = 5
# Each stem frequency threshold is a separate feature, which distinguishes one-off from repeated use.
STEM_USES = (1, 2, 4)
# Word distances for pair features: bigrams and 1-skip bigrams.
PAIR_DISTANCES = (1, 2)

# Non-ASCII quotation marks, dashes and spaces.
_PUNCTUATION = re.compile("[\u00a0-\u00bf\u2000-\u206f\u3000-\u303f]")


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters. A feature's learning rate is ``alpha / (beta + the norm of its past gradients)``."""

    alpha: float = 4.0
    beta: float = 1.0
    l1: float = 0.5
    l2: float = 0.01
    epochs: int = 5


class ToxicityModel(NamedTuple):
    """Sparse linear model that stores only the features with nonzero weight, at most ``2 ** FEATURE_BITS``."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float


def _feature_keys(
    texts: list[bytes], feature_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, feature) pairs, optionally filtered by ``feature_mask``."""
    normalized = [
        _PUNCTUATION.sub(" ", text.decode(errors="replace")).lower().encode()
        for text in texts
    ]
    words = Words(normalized, NOT_ALPHANUMERIC)
    hashes = words.hashes()
    text_ids = words.owners()
    half = 2 ** (FEATURE_BITS - 1)
    # Reserve half of the feature space for unigrams to avoid hash collisions with the far more numerous pairs.
    stems, counts = unique_counts(
        text_ids << FEATURE_BITS
        | words.stem_hashes(STEM_BYTES).view(np.int64) & (half - 1)
    )
    keys = [text_ids << FEATURE_BITS | hashes.view(np.int64) & (half - 1)]
    keys += [stems[counts >= min_count] ^ min_count for min_count in STEM_USES]
    for distance in PAIR_DISTANCES:
        pairs = combine_hashes(
            hashes[:-distance] + np.uint64(distance), hashes[distance:]
        ).view(np.int64) & (half - 1)
        keys.append(
            (text_ids[distance:] << FEATURE_BITS | half | pairs)[
                text_ids[distance:] == text_ids[:-distance]
            ]
        )
    keys = np.concatenate(keys)
    keys, _ = unique_counts(
        keys if feature_mask is None else keys[feature_mask[keys & (2 * half - 1)]]
    )
    return keys >> FEATURE_BITS, (keys & (2 * half - 1)).astype(np.int32)


def _compute_feature_relevance(
    examples: list[np.ndarray], labels: np.ndarray
) -> np.ndarray:
    """Score how well each feature separates the classes, from 0 to 1. This is the feature's value when present.

    Based on the log-count ratio between the two classes (Wang and Manning, 2012), minus its standard error.
    Without this scaling, the thousands of neutral words in a long text would outweigh the few informative ones.
    """
    toxic_counts, clean_counts = np.zeros((2, 2**FEATURE_BITS), np.float32)
    for features, label in zip(examples, labels):
        toxic_counts[features] += label
        clean_counts[features] += 1 - label
    toxic_fraction = np.float32(
        (toxic_counts.sum() + 1) / (toxic_counts.sum() + clean_counts.sum() + 2)
    )
    std_error = 1 / np.sqrt(
        (toxic_counts + clean_counts + 1) * toxic_fraction * (1 - toxic_fraction)
    )
    abs_log_ratio = np.abs(
        np.log(
            (toxic_counts / toxic_fraction + 1)
            / (clean_counts / (1 - toxic_fraction) + 1)
        )
    )
    return np.tanh(np.maximum(abs_log_ratio - std_error, 0) ** 2 / 8)


def fit_ftrl(
    texts: list[bytes], labels: list[float], settings: FtrlConfig = FtrlConfig()
) -> ToxicityModel:
    """Train online, one example at a time in input order. With no examples, the model always predicts 0.5."""
    examples, labels = [], np.array(labels, np.float32)
    for chunk in iter_chunks(texts):
        text_ids, features = _feature_keys(chunk)
        examples += np.split(
            features, np.searchsorted(text_ids, np.arange(1, len(chunk)))
        )
    relevance = _compute_feature_relevance(examples, labels)
    active = np.flatnonzero(relevance)
    # Coordinates are the features with nonzero relevance, followed by the intercept, which has no L1 penalty.
    inputs = np.append(relevance[active], 1.0)
    l1 = np.append(np.full(len(active), settings.l1), 0.0)
    examples = [
        np.append(np.searchsorted(active, ids[relevance[ids] > 0]), len(active))
        for ids in examples
    ]
    linear_term, grad_sq_sum = np.zeros((2, len(inputs)))

    def compute_weights(coordinates) -> np.ndarray:
        thresholded = np.maximum(np.abs(linear_term[coordinates]) - l1[coordinates], 0)
        quadratic_term = (
            settings.beta + np.sqrt(grad_sq_sum[coordinates])
        ) / settings.alpha + settings.l2
        return -np.sign(linear_term[coordinates]) * thresholded / quadratic_term

    for _ in range(settings.epochs):
        for coordinates, label in zip(examples, labels):
            weights = compute_weights(coordinates)
            old_sum = grad_sq_sum[coordinates]
            gradient = (sigmoid(weights @ inputs[coordinates]) - label) * inputs[
                coordinates
            ]
            grad_sq_sum[coordinates] = new_sum = old_sum + gradient**2
            linear_term[coordinates] += (
                gradient
                - weights * (np.sqrt(new_sum) - np.sqrt(old_sum)) / settings.alpha
            )
    weights = compute_weights(slice(None)) * inputs
    nonzero = np.flatnonzero(weights[:-1])
    return ToxicityModel(
        active[nonzero].astype(np.int32),
        weights[nonzero].astype(np.float32),
        float(weights[-1]),
    )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    settings: FtrlConfig = FtrlConfig(),
    *,
    max_rows: int = SAMPLE_ROWS,
    max_bytes: int = SAMPLE_BYTES,
) -> ToxicityModel:
    """Train on a sample of labelled documents, capped at ``max_rows`` and ``max_bytes``. Texts aren't truncated.

    ``labels`` has ``doc_id`` and ``label`` (1 for toxic). Null labels are ignored and duplicates are averaged.
    """
    return fit_on_sample(
        sample_labelled_docs(docs, labels, max_rows, max_bytes),
        partial(fit_ftrl, settings=settings),
    )


def predict(texts: list[bytes], model: ToxicityModel) -> np.ndarray:
    feature_mask = np.zeros(2**FEATURE_BITS, bool)
    feature_mask[model.features] = True
    text_ids, features = _feature_keys(texts, feature_mask)
    weights = model.weights[np.searchsorted(model.features, features)]
    return sigmoid(model.intercept + np.bincount(text_ids, weights, len(texts)))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1 over the full text. Null or empty texts are scored by the intercept only."""
    model_bc = docs.sparkSession.sparkContext.broadcast(tuple(model))
    return annotate(
        docs,
        lambda texts: [predict(texts, ToxicityModel(*model_bc.value))],
        "toxicity double",
    )
