"""Secret scanning with regex patterns and two character-level Markov models.

The patterns detect secrets with a known format. All other long tokens are classified by the log-likelihood ratio
between a model of random strings and a model of ordinary identifiers.
"""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, regexp_replace, split

from cohortlake.llm.arrays import sizes_to_offsets, concat_ranges
from cohortlake.llm.batches import TEXT_BYTES, annotate, iter_chunks, values
from cohortlake.llm.sampling import bounded_sample
from cohortlake.llm.words import Words

SAMPLE_ROWS = 2_000
SAMPLE_BYTES = 8 * 2**20


class SecretPattern(NamedTuple):
    regex: str
    secret_group: int
    shortest: int


PATTERNS = {
    "assign": SecretPattern(
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": SecretPattern("AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": SecretPattern("[0-9a-f]{16,}", 0, 16),
}
MODEL_KIND = "markov"
KINDS = (*PATTERNS, MODEL_KIND)

# Tokens are runs of these characters, which map to states starting at 1. State 0 is the start-of-token state.
_ALPHABET = (string.ascii_letters + string.digits + "+/_-").encode()
_SEPARATORS = bytes(code for code in range(256) if code not in _ALPHABET)
_BYTE_TO_STATE = bytes(_ALPHABET.find(code) + 1 for code in range(256))
_NUM_STATES = len(_ALPHABET) + 1
# Interpolation weight of the lower-order estimate, which uses one less character of context.
_BACK_OFF = 0.4


def _encode_transitions(data: bytes, positions: np.ndarray) -> np.ndarray:
    """Encode each token character and the two preceding characters of its token as a trigram index."""
    states = np.frombuffer(data.translate(_BYTE_TO_STATE), np.uint8)
    previous = states[positions - 1].astype(np.int64)
    return (
        states[positions - 2] * (previous > 0) * np.int64(_NUM_STATES) + previous
    ) * _NUM_STATES + states[positions]


def _log_probabilities(counts: np.ndarray) -> np.ndarray:
    """Return the interpolated log probability of each character given the previous two."""
    estimate = np.full(_NUM_STATES, 1 / len(_ALPHABET))
    for ngram_counts in (counts.sum(axis=(0, 1)), counts.sum(axis=0), counts):
        smoothed = (ngram_counts + _NUM_STATES * estimate) / (
            ngram_counts.sum(axis=-1, keepdims=True) + _NUM_STATES
        )
        estimate = (1 - _BACK_OFF) * smoothed + _BACK_OFF * estimate
    return np.log(estimate)


def _count_transitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, _NUM_STATES**3), np.int64)
    for batch in batches:
        for label in (False, True):
            for texts in iter_chunks(
                values(batch["text"].filter(pc.equal(batch["is_random"], label)))
            ):
                tokens = Words(texts, _SEPARATORS)
                transitions = _encode_transitions(
                    tokens.data, concat_ranges(tokens.starts, tokens.ends)
                )
                counts[int(label)] += np.bincount(transitions, minlength=_NUM_STATES**3)
    cells = np.flatnonzero(counts)
    yield pa.record_batch({"cell": cells, "count": counts.ravel()[cells]})


def train_markov_models(samples: DataFrame) -> np.ndarray:
    """Train on any number of samples (``text``, ``is_random``) and return each transition's log-likelihood ratio.

    Tokens inherit their sample's label, and unlabelled samples are ignored. If either class has no tokens,
    all ratios are zero and the model detects nothing.
    """
    labelled = samples.selectExpr(
        f"{TEXT_BYTES} AS text", "CAST(is_random AS BOOLEAN) AS is_random"
    )
    partial_counts = labelled.mapInArrow(_count_transitions, "cell long, count long")
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros((2, _NUM_STATES, _NUM_STATES, _NUM_STATES))
    counts.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    ordinary_counts, random_counts = counts
    if not (ordinary_counts.any() and random_counts.any()):
        return np.zeros(_NUM_STATES**3, np.float32)
    return (
        (_log_probabilities(random_counts) - _log_probabilities(ordinary_counts))
        .astype(np.float32)
        .ravel()
    )


def samples_from_corpus(
    docs: DataFrame, max_rows: int = SAMPLE_ROWS, max_bytes: int = SAMPLE_BYTES
) -> DataFrame:
    """Generate labelled samples from an unlabelled corpus, using at most ``max_rows`` texts and ``max_bytes``.

    Ordinary samples are the words outside pattern matches, both as written and joined in common identifier styles.
    Random samples are digests of the lines, encoded in the alphabets typically used for keys.
    """
    secret_regex = "|".join(pattern.regex for pattern in PATTERNS.values())
    texts = bounded_sample(docs, max_rows, max_bytes).select(col("text").cast("string"))
    lines = texts.select(
        explode(split(regexp_replace("text", secret_regex, " "), "\n")).alias("line")
    )
    ordinary_exprs = (
        "line",
        "replace(initcap(line), ' ', '')",
        "replace(upper(line), ' ', '_')",
        "replace(lower(line), ' ', substr('_-/', pmod(hash(line), 3) + 1, 1))",
        "replace(line, ' ', format_string(elt(pmod(hash(line), 3) + 1, '_%d_', '-%d-', '%d/'), length(line) * 7))",
    )
    digest = "base64(unhex(sha2(line, 384)))"
    hex_digests = ("sha2(line, 224)", "upper(sha2(line, 256))")
    random_exprs = (
        *hex_digests,
        digest,
        f"translate({digest}, '+/', '-_')",
        f"upper({digest})",
    )
    stack_args = f"concat_ws(' ', {', '.join(ordinary_exprs)}), false, concat_ws(' ', {', '.join(random_exprs)}), true"
    return lines.selectExpr(f"stack(2, {stack_args}) AS (text, is_random)")


def _find_pattern_spans(texts: list[bytes]) -> Iterator[tuple[int, str, int, int, int]]:
    column = pa.array(texts, pa.large_binary())
    for kind, pattern in PATTERNS.items():
        # Prefilter with Arrow's regex engine: it skips the many non-matching texts much faster, but can't list matches.
        for text_index in np.flatnonzero(
            pc.match_substring_regex(column, pattern.regex)
        ):
            for match in re.finditer(
                pattern.regex, texts[text_index].decode(errors="replace"), re.ASCII
            ):
                if len(match[pattern.secret_group]) >= pattern.shortest:
                    yield text_index, kind, *match.span(), match.start(
                        pattern.secret_group
                    )


def _find_random_token_spans(
    texts: list[bytes], log_ratios: np.ndarray, min_length: int, threshold: float
) -> Iterator[tuple]:
    tokens = Words(texts, _SEPARATORS)
    candidates = np.flatnonzero(tokens.ends - tokens.starts >= min_length)
    sizes = tokens.ends[candidates] - tokens.starts[candidates]
    char_scores = log_ratios[
        _encode_transitions(
            tokens.data,
            concat_ranges(tokens.starts[candidates], tokens.ends[candidates]),
        )
    ]
    flagged = candidates[
        np.add.reduceat(char_scores, sizes_to_offsets(sizes)[:-1], dtype=np.float64)
        > threshold * sizes
    ]
    current_index = None
    for text_index, start, end in zip(
        tokens.owner_of(flagged), tokens.starts[flagged], tokens.ends[flagged]
    ):
        if text_index != current_index:
            current_index = text_index
            byte_offset = tokens.text_starts[text_index]
            char_offset = 0
        char_offset += len(tokens.data[byte_offset:start].decode(errors="replace"))
        byte_offset = start
        yield text_index, char_offset, char_offset + int(end - start)


def _scan(
    texts: list[bytes], log_ratios: np.ndarray, min_length: int, threshold: float
) -> list[list[tuple]]:
    spans = [[] for _ in texts]
    covered = [bytearray(len(text)) for text in texts]
    for text_index, kind, start, end, value_start in _find_pattern_spans(texts):
        spans[text_index].append((kind, start, end, value_start))
        covered[text_index][start:end] = b"\x01" * (end - start)
    for text_index, start, end in _find_random_token_spans(
        texts, log_ratios, min_length, threshold
    ):
        if not all(covered[text_index][start:end]):
            spans[text_index].append((MODEL_KIND, start, end, start))
    return [
        sorted(text_spans, key=lambda span: (span[1], KINDS.index(span[0])))
        for text_spans in spans
    ]


def scan_secrets(
    docs: DataFrame,
    log_ratios: np.ndarray,
    *,
    min_length: int = 16,
    threshold: float = 0.6,
) -> DataFrame:
    """Add a ``secrets`` column of spans (``kind``, ``start``, ``end``), sorted by start and then in ``KINDS`` order.

    Offsets are in code points. Each of ``PATTERNS`` contributes its leftmost matches whose secret meets the pattern's
    minimum length. An assignment's span includes the key name, and ``value_start`` is the offset of the secret itself.
    The Markov models add each token of at least ``min_length`` characters whose per-character log-likelihood ratio
    exceeds ``threshold``, unless pattern matches fully cover it. Null and empty texts have no spans.
    """
    broadcast_ratios = docs.sparkSession.sparkContext.broadcast(log_ratios)
    schema = (
        "secrets array<struct<kind: string, start: long, end: long, value_start: long>>"
    )
    return annotate(
        docs,
        lambda texts: [_scan(texts, broadcast_ratios.value, min_length, threshold)],
        schema,
    )
