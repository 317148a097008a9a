"""A suffix array over word ids, with vectorized search for multiple patterns."""

import numpy as np

from cohortlake.llm.arrays import is_run_start

SENTINEL = -1


class SuffixArray:
    """The sorted suffixes of ``symbols``.

    A ``SENTINEL`` terminates a suffix and never starts one. The last symbol must be a ``SENTINEL``.
    """

    def __init__(self, symbols: np.ndarray):
        self.symbols = symbols
        self.positions = _sort_suffixes(symbols)

    def narrow(
        self, low: np.ndarray, high: np.ndarray, depth: int, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Narrow each range of suffixes sharing a ``depth``-symbol prefix to those whose next symbol is the target."""
        low = self._first_reaching(low, high, depth, targets)
        return low, self._first_reaching(low, high, depth, targets + 1)

    def _first_reaching(
        self, low: np.ndarray, high: np.ndarray, depth: int, targets: np.ndarray
    ) -> np.ndarray:
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) // 2
            is_below = self.symbols[self.positions[middle] + depth] < targets[active]
            low[active[is_below]] = middle[is_below] + 1
            high[active[~is_below]] = middle[~is_below]
            active = active[low[active] < high[active]]
        return low


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only groups that are still tied (Larsson and Sadakane, 2007)."""
    size = len(symbols)
    positions = np.flatnonzero(symbols != SENTINEL)
    # Sentinels get unique ranks below all other symbols, so no comparison runs past one.
    ranks = np.where(
        symbols == SENTINEL, np.arange(size), symbols.astype(np.int64) + size
    )
    tied, prefix_length = np.arange(len(positions)), 1
    while len(tied):
        suffixes = positions[tied]
        keys = ranks[suffixes] << 32 | ranks[suffixes + prefix_length]
        order = np.argsort(keys)
        suffixes = suffixes[order]
        is_group_start = is_run_start(keys[order])
        positions[tied] = suffixes
        ranks[suffixes] = np.maximum.accumulate(tied * is_group_start) + size
        tied = tied[~(is_group_start & np.roll(is_group_start, -1))]
        prefix_length = 2 * prefix_length
    return positions
