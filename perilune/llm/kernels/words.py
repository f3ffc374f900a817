"""Vectorized tokenization and 64-bit hashing of words and sliding word windows."""

from collections.abc import Sequence

import numpy as np


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 step, a bijection on uint64 in which every input bit affects every output bit."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def odd_constants(count: int, seed: int) -> np.ndarray:
    return splitmix64(
        splitmix64(np.full(count, seed, np.uint64)) + np.arange(count, dtype=np.uint64)
    ) | np.uint64(1)


def positions_within_groups(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its group, for consecutive groups of the given sizes."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


class TokenizedTexts:
    """A batch of texts tokenized on ASCII whitespace, with words indexed consecutively across all texts.

    Text `t` has `counts[t]` words, starting at index `bounds[t]`. Word `w` begins at byte offset
    `starts[w] - text_starts[t]` within its text.
    """

    def __init__(self, texts: Sequence[bytes]):
        joined = b" ".join([b"", *texts, b" " * 8])
        data = np.frombuffer(joined, np.uint8)
        is_whitespace = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
        word_boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
        self.starts = word_boundaries[0::2]
        self.text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)
        self.hashes = _hash_slices(joined, self.starts, word_boundaries[1::2])

    def starts_window(self, width: int) -> np.ndarray:
        """Return a mask of the words that start a full window of `width` words within a single text."""
        return (
            np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.hashes))
            >= width
        )


def window_hashes(hashes: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """Hash the window of `width` words starting at each word. Windows are truncated at the end of the array."""
    total = np.zeros(len(hashes), np.uint64)
    for shift, factor in enumerate(odd_constants(min(width, len(hashes)), seed)):
        total[: len(hashes) - shift] += hashes[shift:] * factor
    return splitmix64(total)


def _hash_slices(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash slices in eight-byte chunks. `data` must have at least seven bytes of padding after the last slice."""
    chunk_counts = (ends - starts + 7) >> 3
    offsets = positions_within_groups(chunk_counts) << 3
    chunk_starts = np.repeat(starts, chunk_counts) + offsets
    excess_bytes = np.maximum(chunk_starts + 8 - np.repeat(ends, chunk_counts), 0)
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    chunks = uint64_view[chunk_starts] << (excess_bytes << 3).view(np.uint64)
    chunk_hashes = splitmix64(
        splitmix64(chunks) + (offsets + excess_bytes).view(np.uint64)
    )
    return np.add.reduceat(chunk_hashes, np.cumsum(chunk_counts) - chunk_counts)
