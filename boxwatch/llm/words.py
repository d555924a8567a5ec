"""Vectorised word splitting and 64-bit hashing for batches of UTF-8 encoded texts."""

import re
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

_SPACE = ord(" ")
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def make_translation_table(separators: bytes, lower: bool) -> bytes:
    """Build a translation table that maps the regex class `separators` to spaces and optionally lowercases ASCII."""
    all_bytes = bytes(range(256))
    return re.sub(separators, b" ", all_bytes.lower() if lower else all_bytes)


PRESERVE_CASE = make_translation_table(rb"[\x20\x09-\x0D]", lower=False)
LOWER_CASE = make_translation_table(rb"[\x20\x09-\x0D]", lower=True)
NO_PUNCTUATION = make_translation_table(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]", lower=True)


class Words:
    """The words in a batch of texts, indexed consecutively across the batch.

    Attributes:
        data: the translated texts, concatenated with spaces around each.
        text_starts: the byte offset of each text in `data`.
        starts, ends: the byte offsets of each word in `data`.
        bounds: word offsets; text i contains words bounds[i] to bounds[i + 1], exclusive.
        counts: the word count of each text.
    """

    def __init__(self, texts: Sequence[bytes], table: bytes):
        # Pad the buffer so that an 8-byte read is safe at any offset within a word.
        self.data = b" ".join([b"", *texts, b" " * 8]).translate(table)
        self.text_starts = sizes_to_offsets([len(text) + 1 for text in texts]) + 1
        is_word_byte = np.frombuffer(self.data, np.uint8) != _SPACE
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return owners(self.counts)

    def hashes(self) -> np.ndarray:
        return hash_slices(self.data, self.starts, self.ends)

    def single_spaced(self) -> tuple[bytes, np.ndarray]:
        """Return a buffer with one space after each word, and the word offsets including the final end offset."""
        data = np.frombuffer(self.data, np.uint8)
        keep_mask = data != _SPACE
        keep_mask[self.ends] = True
        return data[keep_mask].tobytes(), sizes_to_offsets(self.ends - self.starts + 1)


class NgramHashes:
    """Hashes word n-grams in constant time each, using polynomial prefix sums."""

    def __init__(self, word_hashes: np.ndarray):
        size = len(word_hashes) + 1
        self._sums = np.zeros(size, np.uint64)
        np.cumsum(
            word_hashes * np.full(size - 1, _HASH_MULTIPLIER, np.uint64).cumprod(),
            out=self._sums[1:],
        )
        self._rewind = np.full(
            size, pow(_HASH_MULTIPLIER, -1, 1 << 64), np.uint64
        ).cumprod()

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._rewind[starts])


class KeyIndex:
    """Maps keys to their indices in an array of unique keys. Unknown keys map to -1, which selects a table's last row."""

    def __init__(self, keys: np.ndarray):
        self._index = pd.Index(keys)

    def __len__(self) -> int:
        return len(self._index)

    def of(self, keys: np.ndarray) -> np.ndarray:
        return self._index.get_indexer(keys)


def hash_slices(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the full contents of each slice. `data` must extend at least seven bytes past the last slice."""
    blocks = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    lengths = ends - starts
    hashes = blocks[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
    hashes += lengths.view(np.uint64) * np.uint64(_HASH_MULTIPLIER)
    long_idx = np.flatnonzero(lengths > 8)
    if len(long_idx):
        n_extra_blocks = (lengths[long_idx] - 1) // 8
        slice_idx = np.repeat(long_idx, n_extra_blocks)
        offsets = 8 * concat_ranges(1, n_extra_blocks)
        extra_blocks = blocks[starts[slice_idx] + offsets] & _LOW_BYTE_MASKS.take(
            lengths[slice_idx] - offsets, mode="clip"
        )
        extra_blocks += offsets.view(np.uint64) * np.uint64(_HASH_MULTIPLIER)
        hashes[long_idx] += np.add.reduceat(
            mix64(extra_blocks), sizes_to_offsets(n_extra_blocks)[:-1]
        )
    return mix64(hashes)


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, or empty bytes for a null."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def decode_utf8(text: bytes) -> str:
    return text.decode(errors="replace")


def to_code_point_offsets(text: bytes, byte_offsets: Sequence[int]) -> list[int]:
    """Convert byte offsets in a UTF-8 text to code point offsets."""
    continuations = np.flatnonzero(np.frombuffer(text, np.uint8) >> 6 == 2)
    return (
        np.asarray(byte_offsets, np.int64)
        - np.searchsorted(continuations, byte_offsets)
    ).tolist()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def sizes_to_offsets(sizes: Sequence[int]) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def owners(sizes: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the sizes of consecutive segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + size) into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment delimited by `offsets`. Empty segments sum to 0."""
    non_empty_idx = np.flatnonzero(np.diff(offsets))
    non_empty_sums = np.add.reduceat(values, offsets[non_empty_idx])
    totals = np.zeros(len(offsets) - 1, non_empty_sums.dtype)
    totals[non_empty_idx] = non_empty_sums
    return totals


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def segmented_value_counts(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each segment's sorted distinct values, their counts, and the segment offsets into the result."""
    values = values.copy()
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    is_start = is_run_start(values)
    is_start[offsets[offsets < len(values)]] = True
    run_starts = np.flatnonzero(is_start)
    return (
        values[run_starts],
        np.diff(run_starts, append=len(values)),
        np.searchsorted(run_starts, offsets),
    )


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges and return their sorted starts and ends."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = starts[1:] > ends[:-1]
    return np.append(starts[:1], starts[1:][gaps]), np.append(
        ends[:-1][gaps], ends[-1:]
    )
