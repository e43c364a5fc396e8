"""Compressed FM-index for a single shard. Searches are vectorized across all queries.

Matching statistics follow Ohlebusch, Gog and Kügel, "Computing Matching Statistics and Maximal
Exact Matches on Compressed Full-Text Indexes" (2010).
"""

import numpy as np


class _RankBitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        popcounts = np.bitwise_count(self.words)
        self.before = np.cumsum(popcounts, dtype=np.int32) - popcounts

    def rank(self, bit: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Count the bits before `position` that equal `bit`."""
        word_idx = position >> 6
        mask = (np.uint64(1) << (position & 63).astype(np.uint64)) - np.uint64(1)
        ones = self.before[word_idx] + np.bitwise_count(self.words[word_idx] & mask)
        return np.where(bit, ones, position - ones)


class WaveletTree:
    """Stores a sequence in under entropy + 1 bits per symbol, plus rank counts and the tree shape.

    Symbols are numbered from 0 by descending frequency. The tree is shaped by their Shannon code
    and stored level by level. Frequent symbols have shallow leaves, always at the left of a level.
    """

    def __init__(self, sequence: np.ndarray):
        counts = np.bincount(sequence)
        symbol_offsets = np.cumsum(counts) - counts
        code_lengths = np.maximum(np.ceil(np.log2(len(sequence) / counts)), 1).astype(
            np.int64
        )
        depth = int(code_lengths[-1])
        widths = 1 << (depth - code_lengths)
        self.codes = np.cumsum(widths) - widths
        self.levels = []
        sequence = sequence.copy()
        for level in range(depth):
            first_symbol = int(np.searchsorted(code_lengths, level, "right"))
            level_offset = symbol_offsets[first_symbol]
            shift = depth - level - 1
            children = (self.codes[first_symbol:] - self.codes[first_symbol]) >> shift
            active = sequence[level_offset:].copy()
            child = children[active - first_symbol]
            bits = _RankBitVector((child & 1).astype(bool))
            nodes = np.arange(children[-1] + 1)
            starts = symbol_offsets[first_symbol + np.searchsorted(children, nodes)]
            node_offsets = starts - bits.rank(
                nodes & 1, starts[nodes & ~1] - level_offset
            )
            sequence[
                node_offsets[child] + bits.rank(child & 1, np.arange(len(active)))
            ] = active
            self.levels.append(
                (first_symbol, level_offset, shift, bits, node_offsets.astype(np.int32))
            )

    def sorted_position(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the count of smaller symbols plus the rank of `symbols[i]` at `positions[..., i]`."""
        order = np.argsort(symbols)
        symbols = symbols[order]
        mapped = positions[..., order].copy()
        codes = self.codes[symbols]
        for first_symbol, level_offset, shift, bits, node_offsets in self.levels:
            start = np.searchsorted(symbols, first_symbol)
            child = (codes[start:] - self.codes[first_symbol]) >> shift
            mapped[..., start:] = node_offsets[child] + bits.rank(
                child & 1, mapped[..., start:] - level_offset
            )
        result = np.empty_like(mapped)
        result[..., order] = mapped
        return result


class _MinSegmentTree:
    """A range-minimum segment tree over small non-negative integers."""

    def __init__(self, values: np.ndarray):
        self.size = 1 << len(values).bit_length()
        level = np.zeros(self.size, np.min_scalar_type(values.max()))
        level[: len(values)] = values
        levels = [level]
        while len(level) > 1:
            level = np.minimum(level[0::2], level[1::2])
            levels.append(level)
        self.nodes = np.concatenate([level, *reversed(levels)])

    def any_below(
        self, low: np.ndarray, high: np.ndarray, bound: np.ndarray
    ) -> np.ndarray:
        """Return whether any value in `low:high` is below `bound`."""
        found = np.zeros(len(low), bool)
        query_idx = np.arange(len(low))
        low = low + self.size
        high = high + self.size
        while (active := (low < high) & ~found[query_idx]).any():
            query_idx = query_idx[active]
            low = low[active]
            high = high[active]
            found[query_idx] = (
                np.minimum(self.nodes[low], self.nodes[high - 1]) < bound[query_idx]
            )
            low, high = (low + 1) >> 1, high >> 1
        return found

    def nearest_below(
        self, start: np.ndarray, bound: np.ndarray, step: int
    ) -> np.ndarray:
        """Find the first position with a value below `bound`, from `start` in steps of 1 or -1."""
        near_side = int(step < 0)
        node = start + self.size
        while (skip := self.nodes[node] >= bound).any():
            neighbor = node[skip] + step
            node[skip] = np.where((neighbor & 1) == near_side, neighbor >> 1, neighbor)
        while (is_internal := node < self.size).any():
            child = 2 * node[is_internal] + near_side
            node[is_internal] = child + step * (self.nodes[child] >= bound[is_internal])
        return node - self.size


def _sort_rotations(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort rotations by a prefix longer than `depth`; return their order and capped LCP array."""
    n = len(text)
    ranks = [text.astype(np.int32)]
    order = np.argsort(text)
    for level in range(depth.bit_length()):
        keys = ranks[-1].astype(np.int64) * n + np.roll(ranks[-1], -(1 << level))
        order = np.argsort(keys)
        rank = np.zeros(n, np.int32)
        rank[order[1:]] = np.cumsum(np.diff(keys[order]) != 0)
        ranks.append(rank)
    lcp = np.zeros(n - 1, np.int64)
    for level, rank in reversed(list(enumerate(ranks[:-1]))):
        lcp += (rank[(order[:-1] + lcp) % n] == rank[(order[1:] + lcp) % n]) << level
    return order, np.pad(lcp, 1)


class FMIndex:
    """Finds the longest matches of queries in text segments whose owner id is below a limit.

    `text` holds non-negative symbols, and `owners` a small integer id per position. The text is
    treated as circular, so each segment should end in a separator that no query contains. Queries
    have at most `longest` symbols. Neither the text nor its suffix array is stored.
    """

    def __init__(self, text: np.ndarray, owners: np.ndarray, longest: int):
        counts = np.bincount(text)
        frequency_ranks = np.argsort(np.argsort(-counts, kind="stable"))
        self.alphabet = np.append(np.where(counts > 0, frequency_ranks, -1), -1)
        text = frequency_ranks[text]
        suffix_array, lcp = _sort_rotations(text, longest)
        self.size = len(text)
        self.preceding = WaveletTree(text[suffix_array - 1])
        self.shared = _MinSegmentTree(lcp)
        self.owners = _MinSegmentTree(owners[suffix_array])

    def _shorten(self, intervals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Truncate each match to its parent LCP interval; return that interval and the match length."""
        length = self.shared.nodes[intervals + self.shared.size].max(axis=0)
        bound = np.maximum(length, 1)
        low = np.where(length, self.shared.nearest_below(intervals[0], bound, -1), 0)
        high = np.where(
            length, self.shared.nearest_below(intervals[1], bound, 1), self.size
        )
        return np.stack([low, high]), length

    def matching_statistics(
        self, symbols: np.ndarray, query_lengths: np.ndarray, owner_limits: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match starting at each position of each query.

        `symbols` holds the concatenated queries. Query q has `query_lengths[q]` symbols and only
        matches text segments whose owner is less than `owner_limits[q]`.
        """
        symbols = self.alphabet[np.minimum(symbols, len(self.alphabet) - 1)]
        statistics = np.zeros(len(symbols), np.int64)
        positions = np.cumsum(query_lengths) - 1
        starts = positions + 1 - query_lengths
        intervals = np.tile([[0], [self.size]], len(query_lengths))
        length = np.zeros(len(query_lengths), np.int64)
        while (active := positions >= starts).any():
            positions, starts, owner_limits, length, intervals = (
                state[..., active]
                for state in (positions, starts, owner_limits, length, intervals)
            )
            extended = self.preceding.sorted_position(symbols[positions], intervals)
            found = (symbols[positions] >= 0) & self.owners.any_below(
                *extended, owner_limits
            )
            intervals, length = np.where(found, extended, intervals), length + found
            statistics[positions] = length
            retry = ~found & (length > 0)
            intervals[:, retry], length[retry] = self._shorten(intervals[:, retry])
            positions = positions - ~retry
        return statistics
