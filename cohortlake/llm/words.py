"""Vectorized word tokenization for a chunk of texts, without allocating a Python object per word."""

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

from cohortlake.llm.arrays import (
    sizes_to_offsets,
    combine_hashes,
    is_run_start,
    offsets_to_group_ids,
    mix_hashes,
)

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD = 32


class Words:
    """Texts split into words on ``separators``, which must be ASCII and include the space.

    Words are indexed across the whole chunk; text ``i`` covers ``bounds[i]`` to ``bounds[i + 1]`` (exclusive).
    """

    def __init__(self, texts: list[bytes], separators: bytes, *, lower: bool = False):
        data = b" ".join([b"", *texts, b" " * 8])
        self.data = data.lower() if lower else data
        self._separators = separators
        is_word_byte = np.frombuffer(
            self.data.translate(bytes(code not in separators for code in range(256))),
            bool,
        )
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.text_starts = sizes_to_offsets([len(text) + 1 for text in texts]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_starts)

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return offsets_to_group_ids(self.bounds)

    def owner_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.bounds[1:], self.counts()) - np.arange(len(self))

    def to_arrow(self) -> pa.Array:
        offsets = sizes_to_offsets(self.ends - self.starts)
        values = self.data.translate(None, self._separators)
        return pa.Array.from_buffers(
            pa.large_binary(),
            len(self),
            [None, pa.py_buffer(offsets), pa.py_buffer(values)],
        )

    def _load(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Read up to eight bytes at each start offset as a little-endian uint64."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]

    def stem_hashes(self, prefix_bytes: int) -> np.ndarray:
        """Return a 64-bit hash of the first ``prefix_bytes`` bytes (at most eight) of each word."""
        return mix_hashes(
            self._load(self.starts, np.minimum(self.ends - self.starts, prefix_bytes))
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, processed eight bytes at a time."""
        sizes = self.ends - self.starts
        hashes = combine_hashes(sizes.astype(np.uint64), self._load(self.starts, sizes))
        pending = np.flatnonzero(sizes > 8)
        for offset in range(8, _LONG_WORD, 8):
            bytes_left = sizes[pending] - offset
            hashes[pending] = combine_hashes(
                hashes[pending], self._load(self.starts[pending] + offset, bytes_left)
            )
            pending = pending[bytes_left > 8]
        hashes[pending] = [
            xxh64_intdigest(self.data[self.starts[i] : self.ends[i]]) for i in pending
        ]
        return hashes

    def cover(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[pa.Array, np.ndarray]:
        """Merge overlapping or adjacent word ranges, which must be sorted by start.

        Return each text's spans (``SPANS_TYPE``, with indices relative to that text) and the number of words covered.
        """
        text_ids = self.owner_of(starts)
        max_ends = np.maximum.accumulate(ends)
        is_span_start = is_run_start(text_ids)
        is_span_start[1:] |= starts[1:] > max_ends[:-1]
        text_ids = text_ids[is_span_start]
        starts = starts[is_span_start]
        ends = max_ends[np.roll(is_span_start, -1)]
        spans = pa.StructArray.from_arrays(
            [starts - self.bounds[text_ids], ends - self.bounds[text_ids]],
            ["start", "end"],
        )
        offsets = np.searchsorted(text_ids, np.arange(len(self.bounds)))
        return pa.ListArray.from_arrays(offsets, spans), np.diff(
            sizes_to_offsets(ends - starts)[offsets]
        )
