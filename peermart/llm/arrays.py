"""Helpers for processing texts, words and n-grams as flat NumPy and Arrow arrays within a task."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Intermediate arrays are many times larger than the input text, so tasks process texts in blocks.
BLOCK_BYTES = 1 << 20
BLOCK_ROWS = 512

# Same seed as Spark's xxhash64, so both produce the same hash for a string.
_HASH_SEED = 42

# The fractional part of the golden ratio in 64 bits. It is odd, and so invertible modulo 2^64.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def fill_null_texts(texts: pa.Array | pa.ChunkedArray) -> pa.LargeStringArray:
    """Combine the texts into a single array, replacing nulls with empty strings."""
    texts = texts.cast(pa.large_string()).fill_null("")
    return texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts


def to_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets that delimit each text."""
    texts = fill_null_texts(texts)
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.LargeStringArray:
    """Build a string array from UTF-8 bytes and offsets. This is the inverse of ``to_bytes``."""
    buffers = pa.py_buffer(offsets), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def wrap_texts(texts: pa.Array, prefix: str, suffix: str) -> pa.LargeStringArray:
    prefix, suffix, separator = (
        pa.scalar(part, pa.large_string()) for part in (prefix, suffix, "")
    )
    return pc.binary_join_element_wise(
        prefix, fill_null_texts(texts), suffix, separator
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers or booleans in each segment. Empty segments sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into a single array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def covered(starts: np.ndarray, lengths: np.ndarray | int, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by any range."""
    start_counts = np.bincount(starts, minlength=size + 1)
    end_counts = np.bincount(starts + lengths, minlength=size + 1)
    return np.cumsum(start_counts - end_counts)[:size] > 0


def block_slices(
    sizes: np.ndarray, max_size: int, max_rows: int | None = None
) -> Iterator[slice]:
    """Yield consecutive row slices within both limits. An oversized row gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        row_capacity = (
            int(np.searchsorted(offsets, offsets[start] + max_size, "right"))
            - 1
            - start
        )
        stop = start + max(1, min(row_capacity, max_rows or row_capacity))
        yield slice(start, stop)
        start = stop


def text_blocks(texts: pa.Array) -> Iterator[pa.LargeStringArray]:
    """Yield the texts in order in size-limited blocks, unsplit and with nulls as empty strings."""
    texts = fill_null_texts(texts)
    for row_slice in block_slices(
        pc.binary_length(texts).to_numpy(), BLOCK_BYTES, BLOCK_ROWS
    ):
        yield texts[row_slice]


def string_hashes(strings: pa.Array) -> np.ndarray:
    """Return the unsigned XXH64 hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = map(xxhash.xxh64_intdigest, encoded, repeat(_HASH_SEED))
    return np.fromiter(hashes, np.uint64, len(strings))


def _mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each output bit depends on all input bits."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


class TokenizedTexts:
    """A batch of texts split into words, which are indexed consecutively across the batch.

    Words are delimited by ASCII whitespace (space and U+0009 to U+000D).
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray) -> None:
        self.data, self.byte_bounds = to_bytes(texts)
        in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        is_boundary = np.ones(len(in_word) + 1, bool)
        is_boundary[1:-1] = ~(in_word[1:] & in_word[:-1])
        is_boundary[self.byte_bounds] = True
        self.byte_starts = np.flatnonzero(in_word & is_boundary[:-1])
        self.byte_lengths = (
            np.flatnonzero(in_word & is_boundary[1:]) + 1 - self.byte_starts
        )
        self.strings = from_bytes(
            self.data[in_word], lengths_to_offsets(self.byte_lengths)
        )
        self.bounds = np.searchsorted(self.byte_starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)
        self.text_of = segment_ids(self.bounds)

    def __len__(self) -> int:
        return len(self.byte_starts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, deterministic across tasks.

        A word of up to 16 bytes is fully determined by its length and its first and last 8 bytes,
        so those words are hashed in one vectorized pass. Longer words are hashed individually.
        """
        uint64_view = np.ndarray(
            len(self.data), "<u8", np.pad(self.data, (0, 8)), strides=(1,)
        )
        starts = self.byte_starts
        lengths = self.byte_lengths
        widths = np.minimum(lengths, 8)
        unused_bits = (64 - 8 * widths).astype(np.uint64)
        prefix, suffix = (
            uint64_view[i] << unused_bits for i in (starts, starts + lengths - widths)
        )
        salted_prefix = prefix + lengths.astype(np.uint64) * np.uint64(HASH_MULTIPLIER)
        hashes = _mix_bits(_mix_bits(salted_prefix) + suffix)
        long_word_indices = np.flatnonzero(lengths > 16)
        hashes[long_word_indices] = string_hashes(self.strings.take(long_word_indices))
        return hashes

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start index of every window of ``size`` words within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - size + 1, 0))

    def phrases(self, starts: np.ndarray, lengths: np.ndarray) -> pa.LargeStringArray:
        """Join the words in each range with single spaces."""
        words = self.strings.take(concat_ranges(starts, lengths))
        word_lists = pa.LargeListArray.from_arrays(lengths_to_offsets(lengths), words)
        return pc.binary_join(word_lists, pa.scalar(" ", pa.large_string()))


class RollingHashes:
    """Polynomial rolling hashes of word n-grams of any length, computed from two prefix sums."""

    def __init__(self, words: TokenizedTexts) -> None:
        def powers(base: int) -> np.ndarray:
            return np.cumprod(np.full(len(words), base, np.uint64))

        self._sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(words.hashes() * powers(HASH_MULTIPLIER), out=self._sums[1:])
        self._shifts = powers(pow(HASH_MULTIPLIER, -1, 2**64))

    def at(self, starts: np.ndarray, size: int) -> np.ndarray:
        return (self._sums[starts + size] - self._sums[starts]) * self._shifts[starts]
