"""Re-Pair compression of one shard's token ids, with random access (Larsson and Moffat, 2000).

Frequent pairs of adjacent symbols are iteratively replaced with new symbols. To allow vectorization, each pass
replaces all pairs whose counts are close to the maximum. Overlaps are resolved in favour of the more frequent pair.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

MIN_PAIR_COUNT = 5  # storing a rule and its length costs as much as four symbols
COUNT_RATIO = 32  # each pass selects the pairs with count >= max count / COUNT_RATIO
MIN_SAVING_FRACTION = (
    0.05  # stop when replacing all frequent pairs would save less than this fraction
)


@dataclass(frozen=True)
class Grammar:
    """A Re-Pair grammar. Terminal ``s`` maps to token id ``alphabet[s]``; higher symbols map to pairs in ``rules``."""

    alphabet: np.ndarray
    rules: np.ndarray  # shape (n_rules, 2)
    lengths: np.ndarray  # number of token ids each rule expands to
    sequence: np.ndarray

    def to_bytes(self) -> dict[str, bytes]:
        """Serialize as little-endian unsigned arrays: 32-bit ids and lengths, symbols per ``choose_symbol_dtype``."""
        return {
            name: getattr(self, name).tobytes()
            for name in ("alphabet", "rules", "lengths", "sequence")
        }

    @classmethod
    def from_bytes(
        cls, alphabet: bytes, rules: bytes, lengths: bytes, sequence: bytes
    ) -> "Grammar":
        ids = np.frombuffer(alphabet, "<u4")
        symbol_dtype = choose_symbol_dtype(len(ids))
        pairs = np.frombuffer(rules, symbol_dtype).reshape(-1, 2)
        return cls(
            ids,
            pairs,
            np.frombuffer(lengths, "<u4"),
            np.frombuffer(sequence, symbol_dtype),
        )

    def extract(self, start: int, stop: int) -> np.ndarray:
        """Decode the token ids in ``[start, stop)``, using rule lengths to skip rules outside the range."""
        first, last = np.searchsorted(self._ends, [start, stop - 1], "right")
        symbols = self.sequence[first : last + 1].astype(np.intp)
        positions = self._ends[first : last + 1] - self._spans.take(symbols) - start
        left_children, right_children = (
            np.pad(side.astype(np.intp), (len(self.alphabet), 0))
            for side in self.rules.T
        )
        ids = np.empty(stop - start, "<u4")
        while len(symbols):
            if positions.min() < 0 or positions.max() >= len(ids):
                in_range = np.flatnonzero(
                    (positions < len(ids)) & (positions + self._spans.take(symbols) > 0)
                )
                symbols = symbols.take(in_range)
                positions = positions.take(in_range)
            is_terminal = symbols < len(self.alphabet)
            terminal_idx = np.flatnonzero(is_terminal)
            nonterminal_idx = np.flatnonzero(~is_terminal)
            ids[positions.take(terminal_idx)] = self.alphabet.take(
                symbols.take(terminal_idx)
            )
            symbols = symbols.take(nonterminal_idx)
            positions = positions.take(nonterminal_idx)
            left = left_children.take(symbols)
            symbols = np.concatenate([left, right_children.take(symbols)])
            positions = np.concatenate([positions, positions + self._spans.take(left)])
        return ids

    @cached_property
    def _spans(self) -> np.ndarray:
        return np.concatenate([np.ones(len(self.alphabet), np.int64), self.lengths])

    @cached_property
    def _ends(self) -> np.ndarray:
        return self._spans.take(self.sequence).cumsum()


def choose_symbol_dtype(n_ids: int) -> np.dtype:
    """Return uint16 if a shard's distinct ids leave at least a quarter of its range for rules, else uint32."""
    return np.dtype("<u2" if n_ids <= 3 * 2**14 else "<u4")


def compress(ids: np.ndarray) -> Grammar:
    """Build a grammar that expands to ``ids``."""
    is_used = np.bincount(ids) > 0
    alphabet = np.flatnonzero(is_used).astype("<u4")
    symbol_dtype = choose_symbol_dtype(len(alphabet))
    sequence = (is_used.cumsum() - 1).astype(symbol_dtype).take(ids)
    rules = np.empty((0, 2), symbol_dtype)
    symbol_lengths = np.ones(len(alphabet), "<u4")
    while len(sequence) > MIN_PAIR_COUNT and (
        n_free_symbols := np.iinfo(symbol_dtype).max + 1 - len(symbol_lengths)
    ):
        # Pack each pair of adjacent symbols into a single integer.
        pairs = np.ndarray(
            len(sequence) - 1,
            f"<u{2 * symbol_dtype.itemsize}",
            sequence,
            strides=sequence.strides,
        ).copy()
        frequent_pairs, counts = _find_frequent_pairs(pairs)
        if counts.sum() < MIN_SAVING_FRACTION * len(sequence):
            break
        selected_pairs = frequent_pairs[counts * COUNT_RATIO >= counts[0]][
            : min(n_free_symbols, 2**16 - 1)
        ]
        positions, ranks = _find_pair_occurrences(pairs, selected_pairs)
        # Skip pairs with too few occurrences left after overlap resolution to justify a rule.
        has_min_count = (
            np.bincount(ranks, minlength=len(selected_pairs)) > MIN_PAIR_COUNT // 2
        )
        if not has_min_count.any():
            break
        retained_idx = np.flatnonzero(has_min_count.take(ranks))
        positions = positions.take(retained_idx)
        ranks = ranks.take(retained_idx)
        sequence[positions] = (
            (len(symbol_lengths) - 1 + has_min_count.cumsum())
            .astype(symbol_dtype)
            .take(ranks)
        )
        keep_mask = np.ones(len(sequence), bool)
        keep_mask[positions + 1] = False
        sequence = sequence.compress(keep_mask)
        new_rules = selected_pairs[has_min_count].view(symbol_dtype).reshape(-1, 2)
        rules = np.concatenate([rules, new_rules])
        symbol_lengths = np.concatenate(
            [symbol_lengths, symbol_lengths[new_rules].sum(axis=1, dtype="<u4")]
        )
    return Grammar(alphabet, rules, symbol_lengths[len(alphabet) :], sequence)


def _find_frequent_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs that occur at least ``MIN_PAIR_COUNT`` times and their counts, by descending count."""
    sorted_pairs = np.sort(pairs)
    # After sorting, each frequent pair yields one contiguous run of indices i where the values at i and
    # i + MIN_PAIR_COUNT - 1 are equal.
    in_run = np.concatenate(
        [
            [False],
            sorted_pairs[MIN_PAIR_COUNT - 1 :] == sorted_pairs[: 1 - MIN_PAIR_COUNT],
            [False],
        ]
    )
    starts, stops = np.flatnonzero(in_run[1:] != in_run[:-1]).reshape(-1, 2).T
    packed_runs = np.sort((starts - stops) << 32 | starts)
    return sorted_pairs[packed_runs & 0xFFFFFFFF], MIN_PAIR_COUNT - 1 - (
        packed_runs >> 32
    )


def _find_pair_occurrences(
    pairs: np.ndarray, selected_pairs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of non-overlapping occurrences of ``selected_pairs`` and the rank of the pair at each.

    Lookups use a hash table without probing. On a collision, the less frequent pair is deferred to the next pass.
    """
    slot_bits = len(selected_pairs).bit_length() + 4

    def hash_to_slots(values: np.ndarray) -> np.ndarray:
        bits = 8 * values.itemsize
        return (values * values.dtype.type(0x9E3779B97F4A7C15 >> (64 - bits))) >> (
            bits - slot_bits
        )

    hash_table = np.zeros(2**slot_bits, np.uint16)
    occupied_slots, best_ranks = np.unique(
        hash_to_slots(selected_pairs), return_index=True
    )
    hash_table[occupied_slots] = best_ranks
    ranks = hash_table.take(hash_to_slots(pairs).astype(np.intp))
    is_replaceable = selected_pairs.take(ranks) == pairs
    # In a run of identical symbols, only every other pair can be replaced.
    repeats = np.flatnonzero(is_replaceable[1:] & (pairs[1:] == pairs[:-1])) + 1
    run_starts = np.maximum.accumulate(
        np.where(np.diff(repeats, prepend=-1) > 1, repeats, 0)
    )
    is_replaceable[repeats[(repeats - run_starts) % 2 == 0]] = False
    overlaps_next = is_replaceable[:-1] & is_replaceable[1:]
    next_has_priority = ranks[1:] < ranks[:-1]
    is_replaceable[:-1] &= ~(overlaps_next & next_has_priority)
    is_replaceable[1:] &= ~(overlaps_next & ~next_has_priority)
    positions = np.flatnonzero(is_replaceable)
    return positions, ranks.take(positions).astype(np.intp)
