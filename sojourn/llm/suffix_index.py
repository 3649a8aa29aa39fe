"""An incremental suffix index backed by a logarithmic number of suffix arrays.

Uses the method of Bentley and Saxe (1980). Suffix arrays do not support insertion, so each new
batch gets its own, and two levels with the same number of batches are merged. After n batches
there are at most log2(n) + 1 levels, and each suffix has been merged at most that many times.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class Level(NamedTuple):
    """A text and the start offsets of its suffixes, sorted by prefix."""

    text: bytes
    suffixes: np.ndarray
    batches: int


def sliding_view(text: bytes, dtype: str) -> np.ndarray:
    """Return a view of ``text`` with an item of ``dtype`` starting at every byte."""
    count = max(len(text) - np.dtype(dtype).itemsize + 1, 0)
    return np.ndarray(count, dtype, text, strides=(1,))


class SuffixIndex:
    """Detects suffixes whose first ``depth`` bytes match a previously indexed suffix.

    Suffixes are sorted and deduplicated by that prefix only, keeping the first occurrence. The
    index therefore grows with the amount of distinct text, however often a passage repeats.
    """

    def __init__(self, depth: int, levels: Sequence[Level] = ()):
        self.depth = depth
        self.levels = list(levels)

    def add(self, strings: Sequence[bytes]) -> np.ndarray:
        """Index a batch of strings, each at least ``depth`` bytes long.

        Returns a flag for each suffix of at least ``depth`` bytes, ordered by string and offset,
        indicating whether it matches an earlier suffix in this batch or in any level.
        """
        text = b"".join(strings)
        counts, string_ids, starts = self._suffixes(strings)

        order = self._sort(text, starts)
        prefixes = self._prefixes(text, starts[order])
        is_new = np.append(True, prefixes[1:] != prefixes[:-1])
        for level in self.levels:
            order, prefixes = order[is_new], prefixes[is_new]
            is_new = ~self._merge_scan(level, prefixes)
        order = order[is_new]

        # Store only the strings that contribute a new suffix.
        keep_mask = np.bincount(string_ids[order], minlength=len(strings)) > 0
        dropped_bytes = np.cumsum((counts + (self.depth - 1)) * ~keep_mask)
        level_text = b"".join(
            string for string, keep in zip(strings, keep_mask) if keep
        )
        self._push(
            Level(level_text, starts[order] - dropped_bytes[string_ids[order]], 1)
        )

        is_duplicate = np.ones(len(starts), bool)
        is_duplicate[order] = False
        return is_duplicate

    def find(self, strings: Sequence[bytes]) -> np.ndarray:
        """Return flags like :meth:`add`, matching only existing levels and indexing nothing."""
        text = b"".join(strings)
        *_, starts = self._suffixes(strings)
        order = self._sort(text, starts)
        prefixes = self._prefixes(text, starts[order])
        found = np.zeros(len(starts), bool)
        for level in self.levels:
            found[order] |= self._merge_scan(level, prefixes)
        return found

    def _suffixes(
        self, strings: Sequence[bytes]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return suffix counts per string, and each suffix's string index and joined-text offset."""
        counts = np.array([len(string) for string in strings]) - (self.depth - 1)
        string_ids = np.repeat(np.arange(len(strings)), counts)
        return (
            counts,
            string_ids,
            np.arange(len(string_ids)) + string_ids * (self.depth - 1),
        )

    def _prefixes(self, text: bytes, starts: np.ndarray) -> np.ndarray:
        return sliding_view(text, f"S{self.depth}")[starts]

    def _sort(self, text: bytes, starts: np.ndarray) -> np.ndarray:
        """Return a stable argsort of the suffixes by prefix, presorting on their leading bits."""
        index_mask = np.uint64((1 << len(starts).bit_length()) - 1)
        beyond_depth_mask = np.uint64((1 << 8 * max(8 - self.depth, 0)) - 1)
        sort_keys = sliding_view(text + bytes(7), ">u8")[starts] & ~(
            index_mask | beyond_depth_mask
        )
        coarse_order = (
            np.sort(sort_keys | np.arange(len(starts), dtype=np.uint64)) & index_mask
        )
        coarse_order = coarse_order.astype(np.intp)
        return coarse_order[
            np.argsort(self._prefixes(text, starts[coarse_order]), kind="stable")
        ]

    def _merge_scan(self, level: Level, prefixes: np.ndarray) -> np.ndarray:
        """Flag the sorted ``prefixes`` that equal the preceding level prefix in merge order."""
        level_prefixes = self._prefixes(level.text, level.suffixes)
        if not len(level_prefixes):
            return np.zeros(len(prefixes), bool)
        positions = np.flatnonzero(
            _merge_order(level_prefixes, prefixes) >= len(level_prefixes)
        )
        return level_prefixes[positions - np.arange(len(prefixes)) - 1] == prefixes

    def _push(self, level: Level) -> None:
        while self.levels and self.levels[-1].batches == level.batches:
            older = self.levels.pop()
            order = _merge_order(
                *(self._prefixes(side.text, side.suffixes) for side in (older, level))
            )
            suffixes = np.concatenate(
                [older.suffixes, level.suffixes + len(older.text)]
            )
            level = Level(older.text + level.text, suffixes[order], 2 * level.batches)
        self.levels.append(level)


def _merge_order(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the indices that merge two sorted arrays. The stable sort does this in one pass."""
    return np.argsort(np.concatenate([left, right]), kind="stable")
