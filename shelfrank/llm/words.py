"""Vectorized word splitting and n-gram hashing for batches of text, backed by flat arrays."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE_BYTE = 0x20
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)  # 2**64 divided by the golden ratio
LONG_WORD_BYTES = 32
PREFIX_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)

# Byte translation tables that normalize word separators to spaces. Non-ASCII bytes are left unchanged.
CASE_SENSITIVE_TABLE = bytes(
    SPACE_BYTE if bytes([byte]).isspace() else byte for byte in range(256)
)
LOWERCASE_TABLE = CASE_SENSITIVE_TABLE.lower()
ALPHANUMERIC_TABLE = bytes(
    byte if byte > 127 or bytes([byte]).isalnum() else SPACE_BYTE
    for byte in LOWERCASE_TABLE
)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each ``(start, count)`` pair."""
    bounds = offsets(counts)
    return np.repeat(starts - bounds[:-1], counts) + np.arange(bounds[-1])


def to_list_array(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


class WordIndex:
    """Flat index of the words in a batch of non-null texts. Text ``t`` spans words ``bounds[t]:bounds[t + 1]``."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray, translation_table: bytes):
        raw_texts = texts.cast(pa.binary()).to_pylist()
        self._data = b" ".join([b"", *raw_texts, b" " * 8]).translate(translation_table)
        in_word = np.frombuffer(self._data, np.uint8) != SPACE_BYTE
        self._edges = (
            np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        )  # Alternating word start and end offsets
        self.bounds = (
            np.searchsorted(
                self._edges, offsets([len(text) + 1 for text in raw_texts]), "right"
            )
            // 2
        )
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self._edges) // 2

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word, computed in 8-byte chunks."""
        starts, ends = self._edges[::2], self._edges[1::2]
        sizes = ends - starts
        uint64_view = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=(1,))
        hashes = splitmix64(
            (uint64_view[starts] & PREFIX_BYTE_MASKS.take(sizes, mode="clip"))
            ^ (sizes.view(np.uint64) * HASH_MULTIPLIER)
        )
        pending = np.flatnonzero(sizes > 8)
        for byte_offset in range(8, LONG_WORD_BYTES, 8):
            remaining_bytes = sizes[pending] - byte_offset
            chunks = uint64_view[
                starts[pending] + byte_offset
            ] & PREFIX_BYTE_MASKS.take(remaining_bytes, mode="clip")
            hashes[pending] = splitmix64(hashes[pending] ^ chunks)
            pending = pending[remaining_bytes > 8]
        hashes[pending] = [
            xxhash.xxh3_64_intdigest(self._data[starts[i] : ends[i]]) for i in pending
        ]
        return hashes

    def sequence_hashes(self, width: int) -> np.ndarray:
        """Hash the n-gram of ``width`` words starting at each word. Only positions returned by ``windows`` are valid."""
        hashes = self.hashes.copy()
        for step in range(1, width):
            hashes *= HASH_MULTIPLIER
            hashes[:-step] += self.hashes[step:]
        return splitmix64(hashes)

    def windows(self, width: int | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and start word index of each n-gram within a text. ``width`` may vary per text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return np.repeat(np.arange(len(counts)), counts), concat_ranges(
            self.bounds[:-1], counts
        )

    def lists(self, word_indices: np.ndarray, counts: np.ndarray) -> pa.ListArray:
        """Group the words at ``word_indices`` into consecutive lists with lengths ``counts``."""
        buffers = pa.py_buffer(
            np.append(0, self._edges).astype(np.int32)
        ), pa.py_buffer(self._data)
        separators_and_words = pa.StringArray.from_buffers(len(self._edges), *buffers)
        return to_list_array(
            offsets(counts), separators_and_words.take(2 * word_indices + 1)
        )

    def phrases(self, starts: np.ndarray, counts: np.ndarray) -> pa.StringArray:
        """Return each ``(start, count)`` span of words as a space-separated string."""
        return pc.binary_join(self.lists(concat_ranges(starts, counts), counts), " ")
