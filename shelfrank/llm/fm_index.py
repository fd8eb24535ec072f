"""An FM-index over one shard's word sequences, with vectorized search across many texts."""

import numpy as np

from shelfrank.llm.words import offsets, concat_ranges

SEPARATOR = 0


class WaveletTree:
    """A sequence of small integers stored as one bit vector per bit position, in the wavelet matrix layout.

    Each level stores one bit of every value, then stably partitions the values for the next level, zeros first
    (Claude, Navarro and Ordóñez, "The wavelet matrix"). A cumulative popcount per 32-bit block gives
    constant-time rank queries.
    """

    def __init__(self, values: np.ndarray, max_value: int):
        self._levels = []
        values = values.astype(np.min_scalar_type(max_value))
        for bit_index in reversed(range(int(max_value).bit_length())):
            is_one = values & (1 << bit_index) != 0
            packed = np.packbits(is_one, bitorder="little")
            bit_vector = np.pad(packed, (0, 4 - len(packed) % 4)).view("<u4")
            ones_before = offsets(np.bitwise_count(bit_vector)).astype(np.int32)
            self._levels.append(
                (bit_index, bit_vector, ones_before, len(values) - int(ones_before[-1]))
            )
            values = np.concatenate([values.compress(~is_one), values.compress(is_one)])

    def follow(self, values: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each value's rank at the given positions, plus a constant offset that depends on the value."""
        for level in self._levels:
            positions = self._descend(level, values, positions)[0]
        return positions

    def count_below(self, values: np.ndarray, spans: np.ndarray) -> np.ndarray:
        """Count the elements in the range ``[spans[0], spans[1])`` that are smaller than each value."""
        counts = np.zeros(len(values), np.int32)
        for level in self._levels:
            spans, zeros, value_bits = self._descend(level, values, spans)
            counts += value_bits * (zeros[1] - zeros[0])
        return counts

    @staticmethod
    def _descend(level: tuple, values: np.ndarray, positions: np.ndarray) -> tuple:
        """Return the positions on the next level, their zero-ranks on this level, and each value's bit here."""
        bit_index, bit_vector, ones_before, n_zeros = level
        blocks = (positions >> 5).astype(np.intp)
        low_bits_mask = (np.uint32(1) << (positions & 31).view(np.uint32)) - np.uint32(
            1
        )
        ones = ones_before.take(blocks) + np.bitwise_count(
            bit_vector.take(blocks) & low_bits_mask
        )
        zeros = positions - ones
        value_bits = values >> bit_index & 1
        return zeros + value_bits * (n_zeros + ones - zeros), zeros, value_bits


class FMIndex:
    """An index over sequences of positive symbols, each tagged with an owner id, stored as two wavelet trees.

    One stores the Burrows-Wheeler transform, and the other the owner id of each sorted suffix. Neither the
    sequences nor their suffix array are retained.
    """

    def __init__(
        self,
        symbols: np.ndarray,
        lengths: np.ndarray,
        owner_ids: np.ndarray,
        n_symbols: int,
        n_owners: int,
    ):
        text = np.full(len(symbols) + len(lengths), SEPARATOR, np.int32)
        text[concat_ranges(offsets(lengths + 1)[:-1], lengths)] = symbols
        suffix_array = build_suffix_array(text)
        self._transform = WaveletTree(text[suffix_array - 1], n_symbols)
        self._owners = WaveletTree(
            np.repeat(owner_ids, lengths + 1)[suffix_array], n_owners
        )
        alphabet = np.arange(n_symbols + 1, dtype=np.int32)
        bucket_starts = offsets(np.bincount(text, minlength=len(alphabet)))[:-1]
        self._shifts = (
            bucket_starts - self._transform.follow(alphabet, np.zeros_like(alphabet))
        ).astype(np.int32)
        self._all_rows = np.array([[0], [len(text)]], np.int32)

    def prepend(self, symbols: np.ndarray, intervals: np.ndarray) -> np.ndarray:
        """Run one backward search step: update each pattern's suffix array interval for a prepended symbol."""
        return self._transform.follow(symbols, intervals) + self._shifts[symbols]

    def matching_statistics(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        owner_ids: np.ndarray,
    ) -> np.ndarray:
        """For each non-empty ``symbols[start:end]``, return the longest suffix length found under a lower owner id."""
        lengths = np.zeros(len(ends), np.int64)
        active = np.arange(len(ends))
        intervals = self._all_rows.repeat(len(ends), axis=1)
        while len(active):
            positions = ends[active] - lengths[active] - 1
            intervals = self.prepend(symbols[positions], intervals)
            is_match = self._owners.count_below(owner_ids[active], intervals) > 0
            lengths[active] += is_match
            can_extend = is_match & (positions > starts[active])
            active = active[can_extend]
            intervals = intervals.compress(can_extend, axis=1)
        return lengths

    def long_matches(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        owner_ids: np.ndarray,
        min_length: int,
    ) -> np.ndarray:
        """Return (text index, start, end) rows covering all matches of ``min_length`` symbols with a lower owner id.

        Each text is scanned backward. After a long match, the scan resumes at the last window that begins
        before the match, since all later windows are contained in it.
        """
        matches = [np.empty((0, 3), np.int64)]
        text_indices = np.arange(len(ends))
        while (has_window := ends - starts[text_indices] >= min_length).any():
            text_indices = text_indices[has_window]
            ends = ends[has_window]
            lengths = self.matching_statistics(
                symbols, starts[text_indices], ends, owner_ids[text_indices]
            )
            matches.append(
                np.column_stack([text_indices, ends - lengths, ends])[
                    lengths >= min_length
                ]
            )
            ends = ends - 1 - np.maximum(lengths - min_length, 0)
        return np.concatenate(matches)


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. Separators rank by position, so comparisons stop at sequence ends."""
    is_separator = text == SEPARATOR
    ranks = np.where(is_separator, is_separator.cumsum() - 1, text + is_separator.sum())
    prefix_length = 1
    while True:
        keys = ranks << 32
        keys[:-prefix_length] |= ranks[prefix_length:]
        order = np.argsort(keys)
        ranks[order] = offsets(np.diff(keys[order]) != 0)
        if ranks[order[-1]] == len(text) - 1:
            return order
        prefix_length *= 2
