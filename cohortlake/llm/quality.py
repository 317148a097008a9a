"""Document quality scoring with attention-based multiple-instance learning.

See Ilse, Tomczak and Welling, "Attention-based Deep Multiple Instance Learning" (2018). A document is a bag
of passages and only the bag has a label. Each passage is encoded, gated attention weights the passages within
a bag, and a logistic layer scores their weighted mean. All three components are trained jointly.
"""

import string
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from cohortlake.llm.arrays import (
    sizes_to_offsets,
    is_run_start,
    offsets_to_group_ids,
    concat_ranges,
    sigmoid,
)
from cohortlake.llm.batches import annotate, iter_chunks
from cohortlake.llm.sampling import fit_on_sample, sample_labelled_docs
from cohortlake.llm.words import WHITE_SPACE, Words

SAMPLE_ROWS = 8_000
SAMPLE_BYTES = 24 * 2**20

PASSAGE_WORDS = 48
_HIDDEN, _ATTENTION = 24, 12

# Character classes for the byte histogram. All other bytes fall into one extra class.
_BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    *string.punctuation,
)
_BYTE_TO_CLASS = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(_BYTE_CLASSES)
            if chr(code) in members
        ),
        len(_BYTE_CLASSES),
    )
    for code in range(256)
)
_WORD_SIZES, _WORD_BUCKETS = 16, 64
_NUM_FEATURES = len(_BYTE_CLASSES) + 1 + _WORD_SIZES + _WORD_BUCKETS + 3

Parameters = dict[str, np.ndarray]


class Bags(NamedTuple):
    """A feature matrix with one row per passage. The rows of document ``i`` are at ``bounds[i]:bounds[i + 1]``."""

    features: np.ndarray
    bounds: np.ndarray


class _Activations(NamedTuple):
    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


def _split_passages(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Split each text evenly into one or more passages. Return passage offsets by text and word offsets by passage."""
    passage_counts = np.maximum(-(-words.counts() // PASSAGE_WORDS), 1)
    bounds = sizes_to_offsets(passage_counts)
    text_ids = offsets_to_group_ids(bounds)
    starts = (
        words.bounds[text_ids]
        + (np.arange(bounds[-1]) - bounds[text_ids])
        * words.counts()[text_ids]
        // passage_counts[text_ids]
    )
    return bounds, np.append(starts, len(words))


def _class_frequencies(
    passage_ids: np.ndarray, classes: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    counts = np.bincount(
        passage_ids * shape[1] + classes, minlength=shape[0] * shape[1]
    ).reshape(shape)
    return counts.astype(np.float32) / np.maximum(
        counts.sum(axis=1, keepdims=True, dtype=np.float32), 1
    )


def _extract_passage_features(
    words: Words, bounds: np.ndarray, word_bounds: np.ndarray
) -> Bags:
    """Compute each passage's byte class, word length and word hash histograms, repetition rates and relative length."""
    num_passages = bounds[-1]
    word_counts = np.diff(word_bounds)
    passage_ids = offsets_to_group_ids(word_bounds)
    hashes = (words.hashes() >> np.uint64(32)).view(np.int64)
    byte_bounds = np.append(words.starts, words.text_starts[-1])[word_bounds]
    byte_bounds[bounds] = words.text_starts
    classes = np.frombuffer(words.data.translate(_BYTE_TO_CLASS), np.uint8)[
        byte_bounds[0] : byte_bounds[-1]
    ]
    keys = passage_ids << 32 | hashes
    repeat_counts = [
        np.bincount(passage_ids[~is_run_start(ordered_keys)], minlength=num_passages)
        for ordered_keys in (keys, np.sort(keys))
    ]
    features = [
        _class_frequencies(
            offsets_to_group_ids(byte_bounds),
            classes,
            (num_passages, len(_BYTE_CLASSES) + 1),
        ),
        _class_frequencies(
            passage_ids,
            np.minimum(words.ends - words.starts, _WORD_SIZES) - 1,
            (num_passages, _WORD_SIZES),
        ),
        _class_frequencies(
            passage_ids, hashes % _WORD_BUCKETS, (num_passages, _WORD_BUCKETS)
        ),
        np.stack(
            [
                *(repeat_counts / np.maximum(word_counts, 1)),
                word_counts / PASSAGE_WORDS,
            ],
            axis=1,
            dtype=np.float32,
        ),
    ]
    return Bags(np.sqrt(np.hstack(features)), bounds)


def build_bags(texts: list[bytes]) -> Bags:
    chunk_bags = [
        _extract_passage_features(words, *_split_passages(words))
        for words in (Words(chunk, WHITE_SPACE) for chunk in iter_chunks(texts))
    ]
    sizes = np.concatenate([np.diff(bags.bounds) for bags in chunk_bags])
    return Bags(
        np.vstack([bags.features for bags in chunk_bags]), sizes_to_offsets(sizes)
    )


def forward(model: Parameters, bags: Bags) -> _Activations:
    bag_starts = bags.bounds[:-1]
    bag_ids = offsets_to_group_ids(bags.bounds)
    encoded = np.tanh(bags.features @ model["encoder"] + model["encoder_bias"])
    content = np.tanh(encoded @ model["content"])
    gate = sigmoid(encoded @ model["gate"])
    attention_logits = (content * gate) @ model["attention"]
    attention = np.exp(
        attention_logits - np.maximum.reduceat(attention_logits, bag_starts)[bag_ids]
    )
    attention /= np.add.reduceat(attention, bag_starts)[bag_ids]
    pooled = np.add.reduceat(attention[:, None] * encoded, bag_starts)
    scores = sigmoid(pooled @ model["output"] + model["output_bias"])
    return _Activations(encoded, content, gate, attention, pooled, scores)


def gradients(model: Parameters, bags: Bags, labels: np.ndarray) -> Parameters:
    """Compute the gradients of the mean cross-entropy loss over the bags."""
    encoded, content, gate, attention, pooled, scores = forward(model, bags)
    bag_ids = offsets_to_group_ids(bags.bounds)
    grad_logits = (scores - labels) / len(labels)
    weighted_grad = grad_logits[bag_ids] * attention
    grad_attention_logits = weighted_grad * (
        (encoded - pooled[bag_ids]) @ model["output"]
    )
    grad_gated = np.outer(grad_attention_logits, model["attention"])
    grad_content = grad_gated * gate * (1 - content**2)
    grad_gate = grad_gated * content * gate * (1 - gate)
    grad_encoded = (
        np.outer(weighted_grad, model["output"])
        + grad_content @ model["content"].T
        + grad_gate @ model["gate"].T
    )
    grad_encoded *= 1 - encoded**2
    return {
        "encoder": bags.features.T @ grad_encoded,
        "encoder_bias": grad_encoded.sum(axis=0),
        "content": encoded.T @ grad_content,
        "gate": encoded.T @ grad_gate,
        "attention": grad_attention_logits @ (content * gate),
        "output": grad_logits @ pooled,
        "output_bias": grad_logits.sum(keepdims=True),
    }


def fit_attention(
    texts: list[bytes],
    labels: list[float],
    steps: int = 800,
    batch: int = 48,
    rate: float = 0.02,
    decay: float = 0.05,
) -> Parameters:
    """Train with AdamW on random mini-batches of bags, using a fixed seed. With no examples, every score is 0.5."""
    rng = np.random.default_rng(0)
    shapes = {
        "encoder": (_NUM_FEATURES, _HIDDEN),
        "content": (_HIDDEN, _ATTENTION),
        "gate": (_HIDDEN, _ATTENTION),
        "attention": (_ATTENTION,),
    }
    model = {
        name: rng.normal(0, shape[0] ** -0.5, shape) for name, shape in shapes.items()
    }
    model |= {
        "encoder_bias": np.zeros(_HIDDEN),
        "output": np.zeros(_HIDDEN),
        "output_bias": np.zeros(1),
    }
    if not texts:
        return model
    bags, labels = build_bags(texts), np.array(labels)
    first_moments = dict.fromkeys(model, 0.0)
    second_moments = dict.fromkeys(model, 0.0)
    for step in range(1, steps + 1):
        batch_indices = rng.choice(len(labels), min(batch, len(labels)), replace=False)
        starts = bags.bounds[batch_indices]
        ends = bags.bounds[batch_indices + 1]
        batch_bags = Bags(
            bags.features[concat_ranges(starts, ends)], sizes_to_offsets(ends - starts)
        )
        for name, gradient in gradients(
            model, batch_bags, labels[batch_indices]
        ).items():
            first_moments[name] = 0.9 * first_moments[name] + 0.1 * gradient
            second_moments[name] = 0.999 * second_moments[name] + 0.001 * gradient**2
            update = (
                first_moments[name]
                / (1 - 0.9**step)
                / (np.sqrt(second_moments[name] / (1 - 0.999**step)) + 1e-8)
            )
            model[name] -= rate * (1 - step / steps) * (update + decay * model[name])
    return model


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = SAMPLE_ROWS,
    max_bytes: int = SAMPLE_BYTES,
) -> Parameters:
    """Train the quality model on a sample of whole labelled texts, capped at ``max_rows`` and ``max_bytes``.

    ``labels`` has ``doc_id`` and ``label`` (1 for good quality). Null labels are ignored and duplicates are averaged.
    """
    return fit_on_sample(
        sample_labelled_docs(docs, labels, max_rows, max_bytes), fit_attention
    )


def predict(
    texts: list[bytes], model: Parameters
) -> tuple[np.ndarray, np.ndarray, list[tuple]]:
    words = Words(texts, WHITE_SPACE)
    bounds, word_bounds = _split_passages(words)
    activations = forward(model, _extract_passage_features(words, bounds, word_bounds))
    top_passages = np.lexsort((-activations.attention, offsets_to_group_ids(bounds)))[
        bounds[:-1]
    ]
    starts = word_bounds[top_passages] - words.bounds[:-1]
    ends = word_bounds[top_passages + 1] - words.bounds[:-1]
    return (
        activations.scores,
        np.diff(bounds),
        list(
            zip(
                starts.tolist(),
                ends.tolist(),
                activations.attention[top_passages].tolist(),
            )
        ),
    )


def score_quality(docs: DataFrame, model: Parameters) -> DataFrame:
    """Add ``quality`` (0 to 1), ``n_passages``, and ``key_passage``, the word span with the highest attention weight.

    Long texts are never truncated. A null or empty text is treated as a single empty passage.
    """
    schema = "quality double, n_passages long, key_passage struct<start: long, end: long, attention: double>"
    return annotate(docs, lambda texts: predict(texts, model), schema)
