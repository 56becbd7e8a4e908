"""Per-shard suffix arrays in NumPy: construction, longest common prefixes (LCP), binary search."""

from __future__ import annotations

import numpy as np

from opsight.llm.arrays import doubling_steps

_KEY_BITS = 63
_LANE_LENGTH = 32
_SEARCH_BATCH_SIZE = 2**14


class Symbols:
    """A sequence of unsigned integers that can be compared eight bytes at a time."""

    def __init__(self, values: np.ndarray):
        self.size = len(values)
        self.padded = np.append(values, np.zeros(8, values.dtype))
        self._words = np.ndarray(
            self.size + 1, "<u8", self.padded, strides=values.itemsize
        ).copy()
        self._bits_shift = (8 * values.itemsize).bit_length() - 1

    def extend_matches(
        self,
        starts: np.ndarray,
        other: Symbols,
        other_starts: np.ndarray,
        known_lcp: np.ndarray,
        limits: np.ndarray,
    ) -> np.ndarray:
        """Return each pair's LCP length, capped at `limits`, assuming `known_lcp` symbols match."""
        lengths, is_equal = self._advance(starts, other, other_starts, known_lcp)
        active = np.flatnonzero(is_equal & (lengths < limits))
        while active.size:
            pairs = starts.take(active), other, other_starts.take(active)
            new_lengths, is_equal = self._advance(*pairs, lengths.take(active))
            lengths[active] = new_lengths
            active = active.compress(is_equal & (new_lengths < limits.take(active)))
        return np.minimum(lengths, limits, out=lengths)

    def _advance(
        self,
        starts: np.ndarray,
        other: Symbols,
        other_starts: np.ndarray,
        known_lcp: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compare the next eight bytes; return the new match lengths and whether all matched."""
        diff_bits = self._words.take(starts + known_lcp, mode="clip")
        diff_bits ^= other._words.take(other_starts + known_lcp, mode="clip")
        return (
            known_lcp
            + (np.bitwise_count(~diff_bits & (diff_bits - 1)) >> self._bits_shift),
            diff_bits == 0,
        )


class SuffixArray:
    """The suffix array of a sequence. `order` holds the start offsets of the sorted suffixes."""

    def __init__(self, values: np.ndarray):
        self._text = Symbols(values)
        self.order, self._tied = sort_suffixes(values)

    def common_prefixes(self, limit: int, at_least: int = 0) -> np.ndarray:
        """Return the LCP length of each suffix in `order` and its predecessor, capped at `limit`.

        Kasai's algorithm processes suffixes in text order, because the LCP drops by at most one
        from each offset to the next. Here the text is split into lanes processed in lockstep. Lanes
        where sorting found no tie of `at_least` symbols are skipped and reported as 0.
        """
        text, size = self._text, self._text.size
        predecessors = np.full(size + _LANE_LENGTH, size, np.int32)
        predecessors[self.order[1:]] = self.order[:-1]
        ties = [suffixes for depth, suffixes in self._tied.items() if depth <= at_least]
        lane_starts = np.arange(0, size, _LANE_LENGTH)
        if ties:
            lane_starts = lane_starts.take(
                np.flatnonzero(np.bincount(ties[-1] // _LANE_LENGTH))
            )
        lcp = np.zeros_like(predecessors)
        prev_lcp = np.zeros_like(lane_starts)
        for offsets in (lane_starts + step for step in range(_LANE_LENGTH)):
            pred_offsets = predecessors.take(offsets)
            known_lcp = np.maximum(prev_lcp - 1, 0)
            limits = np.minimum(limit, size - np.maximum(offsets, pred_offsets))
            prev_lcp = lcp[offsets] = text.extend_matches(
                offsets, text, pred_offsets, known_lcp, limits
            )
        return lcp.take(self.order)

    def keep(self, mask: np.ndarray) -> None:
        """Restrict later searches to suffixes whose start offset is set in `mask`."""
        self.order = self.order.compress(mask.take(self.order))

    def longest_matches(
        self, patterns: Symbols, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length of each pattern's longest matching prefix and one offset of it."""
        rank, left_lcp, right_lcp = self._search(
            patterns, starts, lengths, pass_equal=False
        )
        return (
            np.maximum(left_lcp, right_lcp),
            self.order[np.where(right_lcp > left_lcp, rank, rank - 1)],
        )

    def occurrences(
        self, patterns: Symbols, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first rank and the count of the suffixes that start with each pattern."""
        first_rank = self._search(patterns, starts, lengths, pass_equal=False)[0]
        return (
            first_rank,
            self._search(patterns, starts, lengths, pass_equal=True)[0] - first_rank,
        )

    def _search(
        self,
        patterns: Symbols,
        starts: np.ndarray,
        lengths: np.ndarray,
        pass_equal: bool,
    ) -> np.ndarray:
        results = np.empty((3, len(starts)), np.int64)
        for batch_start in range(0, len(starts), _SEARCH_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _SEARCH_BATCH_SIZE)
            results[:, batch] = self._bisect(
                patterns, starts[batch], lengths[batch], pass_equal
            )
        return results

    def _bisect(
        self,
        patterns: Symbols,
        starts: np.ndarray,
        lengths: np.ndarray,
        pass_equal: bool,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each pattern's insertion point in `order` and its LCP with both neighbours."""
        text = self._text
        low = np.full(len(starts), -1)
        high = np.full(len(starts), len(self.order))
        low_lcp, high_lcp = np.zeros((2, len(starts)), np.int64)
        for _ in range(len(self.order).bit_length()):
            middle = np.maximum((low + high) >> 1, 0)
            suffixes = self.order.take(middle)
            suffix_lengths = text.size - suffixes
            known_lcp = np.minimum(low_lcp, high_lcp)
            limits = np.minimum(lengths, suffix_lengths)
            lcp = text.extend_matches(suffixes, patterns, starts, known_lcp, limits)
            go_right = text.padded.take(suffixes + lcp) < patterns.padded.take(
                starts + lcp
            )
            go_right |= lcp == suffix_lengths
            go_right = (
                go_right | (lcp == lengths)
                if pass_equal
                else go_right & (lcp < lengths)
            )
            # Multiplying by masks is branchless, and several times faster on unpredictable input.
            low_mask = go_right.astype(np.int64)
            high_mask = (~go_right).astype(np.int64)
            low += low_mask * (middle - low)
            high += high_mask * (middle - high)
            np.maximum(low_lcp, low_mask * lcp, out=low_lcp)
            np.maximum(high_lcp, high_mask * lcp, out=high_lcp)
        return high, low_lcp, high_lcp


def sort_suffixes(values: np.ndarray) -> tuple[np.ndarray, dict[int, np.ndarray]]:
    """Return the start offsets of the sorted suffixes, using Larsson-Sadakane prefix doubling.

    Suffixes that share their first `depth` symbols form a group, ranked by its position in the sort
    order. Each pass sorts a group by the rank of the suffix `depth` symbols later, which doubles
    the depth. Singleton groups are final and are skipped in later passes. Also returns the suffixes
    that were still tied at each depth.
    """
    size = len(values)
    index_bits = size.bit_length()
    keys, depth = _leading_symbols(values, _KEY_BITS - index_bits)
    positions = np.arange(size)
    ranks = np.zeros(size + 1, np.int32)
    ties_by_depth = {}
    keys, suffixes = _sort_by_key(keys, positions, index_bits)
    order = suffixes
    while positions.size:
        is_group_start = np.ones(len(keys) + 1, bool)
        is_group_start[1:-1] = keys[1:] != keys[:-1]
        group_starts = np.multiply(positions, is_group_start[:-1], dtype=np.int32)
        np.maximum.accumulate(group_starts, out=group_starts)
        ranks[suffixes] = group_starts + 1
        unsorted = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        positions = positions.take(unsorted)
        suffixes = suffixes.take(unsorted)
        keys = np.left_shift(group_starts.take(unsorted), index_bits, dtype=np.int64)
        keys |= ranks[depth:].take(suffixes)
        keys, suffixes = _sort_by_key(keys, suffixes, index_bits)
        order[positions] = ties_by_depth[depth] = suffixes
        depth *= 2
    return order, ties_by_depth


def _leading_symbols(values: np.ndarray, key_bits: int) -> tuple[np.ndarray, int]:
    """Pack as many leading symbols of each suffix as fit in `key_bits` into a sort key.

    Returns the keys and the number of symbols per key. Code 0 marks the end of the sequence.
    """
    codes = np.cumsum(np.bincount(values, minlength=1) > 0)
    symbol_bits = max(1, int(codes[-1]).bit_length())
    depth = key_bits // symbol_bits
    keys = codes.take(values) << (depth - 1) * symbol_bits
    for step in doubling_steps(1, depth):
        keys[:-step] |= keys[step:] >> step * symbol_bits
    return keys, depth


def _sort_by_key(
    keys: np.ndarray, suffixes: np.ndarray, index_bits: int
) -> tuple[np.ndarray, ...]:
    """Sort suffixes by key, packing both into one integer if they fit to avoid a slower argsort."""
    if 3 * index_bits > _KEY_BITS:
        sort_order = np.argsort(keys)
        return keys[sort_order], suffixes[sort_order]
    keys <<= index_bits
    keys |= suffixes
    keys.sort()
    suffixes = keys & ((1 << index_bits) - 1)
    keys >>= index_bits
    return keys, suffixes
