"""Brute-force reference implementations of the exact operators."""

import math
import re
from hashlib import sha256

from xxhash import xxh64_intdigest


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_normalized_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def windows(words: list[str], size: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def find_secrets_by_pattern(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def remove_duplicate_spans(rows: list[tuple], window_size: int) -> list[tuple]:
    """Return (doc_id, word count, removed word count, remaining words) for each row."""
    min_doc_ids = {}
    for doc_id, text in rows:
        for window in (
            windows(split_on_whitespace(text), window_size)
            if doc_id is not None
            else []
        ):
            min_doc_ids[window] = min(doc_id, min_doc_ids.get(window, doc_id))
    result = []
    for doc_id, text in rows:
        words, removed = split_on_whitespace(text), set()
        for start, window in enumerate(windows(words, window_size)):
            if doc_id is not None and min_doc_ids[window] < doc_id:
                removed.update(range(start, start + window_size))
        result.append(
            (
                doc_id,
                len(words),
                len(removed),
                [word for i, word in enumerate(words) if i not in removed],
            )
        )
    return result


def contamination(
    rows: list[tuple], items: list[tuple], window_size: int
) -> list[tuple]:
    """Return (doc_id, word count, matched word positions, matched benchmark item IDs) for each row."""
    item_ids_by_window = {}
    for item_id, text in items:
        words = split_normalized_words(text)
        for window in windows(words, min(window_size, len(words))) if words else []:
            item_ids_by_window.setdefault(window, set()).add(item_id)
    sizes = {len(window) for window in item_ids_by_window}
    result = []
    for doc_id, text in rows:
        words, hit_positions, matched_ids = split_normalized_words(text), set(), set()
        for start, window in (
            pair for length in sizes for pair in enumerate(windows(words, length))
        ):
            if window in item_ids_by_window:
                hit_positions.update(range(start, start + len(window)))
                matched_ids |= item_ids_by_window[window]
        result.append(
            (
                doc_id,
                len(words),
                sorted(hit_positions),
                sorted(map(str, matched_ids - {None})),
            )
        )
    return result


def longest_overlap(text: str | None, items: list[tuple], window_size: int) -> int:
    words = split_normalized_words(text)
    max_length = 0
    for item_words in (split_normalized_words(text) for _, text in items):
        for length in range(
            max(min(window_size, len(item_words)), max_length + 1), len(item_words) + 1
        ):
            if set(windows(item_words, length)) & set(windows(words, length)):
                max_length = length
    return max_length


def simhash(text: str | None) -> int:
    words = split_on_whitespace(lower_ascii(text))
    shingles = windows(words, min(3, len(words))) if words else []
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def components(fingerprints: dict[int, int], max_distance: int) -> dict[int, int]:
    component_ids = {}
    for root_id in sorted(fingerprints):
        queue = [] if root_id in component_ids else [root_id]
        component_ids.setdefault(root_id, root_id)
        for doc_id in queue:
            for other_id, fingerprint in fingerprints.items():
                if (
                    other_id not in component_ids
                    and ((fingerprint ^ fingerprints[doc_id]) % 2**64).bit_count()
                    <= max_distance
                ):
                    component_ids[other_id] = root_id
                    queue.append(other_id)
    return component_ids


def top_k_dot_products(rows: list[tuple], query_ids: set[int], k: int) -> list[tuple]:
    points = [
        (vec_id, tuple(math.floor(256 * x) for x in vector))
        for vec_id, vector in rows
        if vec_id is not None
        and vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    result = []
    for query_id in query_ids:
        scored = sorted(
            (-sum(a * b for a, b in zip(query, point)), vec_id)
            for query in {point for vec_id, point in points if vec_id == query_id}
            for vec_id, point in points
            if vec_id != query_id
        )
        result += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:k], 1)
        ]
    return result
