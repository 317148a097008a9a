"""Arithmetic on bit-sliced integers (Rinfret, O'Neil and O'Neil, 2001).

An integer column is stored as a list of bitmaps, least significant first, with one bit per row. Each operation
on a 64-bit word processes 64 rows, and leading array axes batch multiple columns or queries.
"""

from collections.abc import Sequence
from itertools import zip_longest

import numpy as np

_EMPTY_BITMAP = np.uint64(0)


def to_bitmap(flags: np.ndarray) -> np.ndarray:
    """Pack the last axis of a boolean array into zero-padded 64-bit words."""
    padded = np.zeros((*flags.shape[:-1], -(-flags.shape[-1] // 64) * 64), bool)
    padded[..., : flags.shape[-1]] = flags
    return np.packbits(padded, axis=-1, bitorder="little").view("<u8")


def to_flags(bitmap: np.ndarray) -> np.ndarray:
    return np.unpackbits(bitmap.view(np.uint8), axis=-1, bitorder="little").view(bool)


def to_slices(values: np.ndarray) -> np.ndarray:
    """Convert unsigned ``values[row, attribute]`` to ``slices[bit, attribute, word]``."""
    bit_width = max(int(values.max(initial=0)).bit_length(), 1)
    return np.stack(
        [
            to_bitmap(values.T >> np.uint64(bit) & np.uint64(1))
            for bit in range(bit_width)
        ]
    )


def add(left: Sequence[np.ndarray], right: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Compute the row-wise sum with a ripple-carry adder."""
    total, carry = [], _EMPTY_BITMAP
    for left_slice, right_slice in zip_longest(left, right, fillvalue=_EMPTY_BITMAP):
        half_sum = left_slice ^ right_slice
        total.append(half_sum ^ carry)
        carry = left_slice & right_slice | half_sum & carry
    return [*total, carry] if carry.any() else total


def weighted_sums(slices: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
    """For each row of ``weights``, sum the attributes scaled by their absolute weights, using shift-and-add.

    Attributes with a negative weight are bitwise inverted, which negates them up to a constant offset.
    """
    num_attributes = slices.shape[1]
    operands = np.concatenate(
        [slices, ~slices, np.zeros((len(slices), 1, slices.shape[2]), np.uint64)],
        axis=1,
    )
    operand_ids = np.arange(num_attributes) + num_attributes * (weights < 0)
    zero_id = 2 * num_attributes
    abs_weights = np.abs(weights)
    total = []
    for bit in reversed(range(int(abs_weights.max(initial=0)).bit_length())):
        has_bit = (abs_weights >> bit & 1).astype(bool)
        selected_ids = np.sort(np.where(has_bit, operand_ids, zero_id))[
            :, : max(has_bit.sum(axis=1).max(), 1)
        ]
        terms = [operand[selected_ids.T] for operand in operands]
        while (num_terms := len(terms[0])) > 1:
            if num_terms % 2:
                terms = [
                    np.concatenate([term, np.zeros_like(term[:1])]) for term in terms
                ]
            terms = add(*zip(*(term.reshape(2, -1, *term.shape[1:]) for term in terms)))
        total = add([_EMPTY_BITMAP, *total], [term[0] for term in terms])
    return total


def select_top_k_rows(
    sums: Sequence[np.ndarray], eligible: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and row indices of the ``k`` largest sums among each query's eligible rows.

    Scans from the most significant slice down, tracking rows that are already selected and rows still tied at the
    cutoff. Rows tied after the last slice have equal sums and fill the remaining slots in row order.
    """
    selected, tied = np.zeros_like(eligible), eligible
    for bitmap in reversed(sums):
        candidates = selected | tied & bitmap
        exceeds_k = np.bitwise_count(candidates).sum(axis=1, keepdims=True) > k
        selected = np.where(exceeds_k, selected, candidates)
        tied = tied & np.where(exceeds_k, bitmap, ~bitmap)
    selected = to_flags(selected)
    tied = to_flags(tied)
    remaining_slots = k - selected.sum(axis=1, keepdims=True)
    return np.nonzero(
        selected | tied & (tied.cumsum(axis=1, dtype=np.int32) <= remaining_slots)
    )


def read(
    sums: Sequence[np.ndarray], queries: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Return the sums for the given (query, row) pairs, modulo 2 ** 64."""
    values = np.zeros(len(rows), np.uint64)
    bit_offsets = (rows % 64).astype(np.uint64)
    for bit, bitmap in enumerate(sums[:64]):
        values |= (
            bitmap[queries, rows // 64] >> bit_offsets & np.uint64(1)
        ) << np.uint64(bit)
    return values.view(np.int64)
