"""Vectorized word splitting and hashing for batches of texts, without creating a Python object per word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Lookup tables that map each byte to a class. A word is a run of bytes of the same class, and class 0 is a delimiter.
_IS_SPACE = [bytes([byte]).isspace() for byte in range(256)]
_IS_WORDLIKE = [byte > 127 or bytes([byte]).isalnum() for byte in range(256)]
NON_WHITESPACE = bytes(not space for space in _IS_SPACE)
LETTERS_AND_DIGITS = bytes(_IS_WORDLIKE)
WORDS_AND_SYMBOLS = bytes(
    0 if space else 2 - wordlike for space, wordlike in zip(_IS_SPACE, _IS_WORDLIKE)
)

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
_SECOND_MULTIPLIER = 0x94D049BB133111EB


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    mixed = values.view(np.uint64) + np.uint64(_GOLDEN)
    mixed ^= mixed >> 30
    mixed *= np.uint64(_FIRST_MULTIPLIER)
    mixed ^= mixed >> 27
    mixed *= np.uint64(_SECOND_MULTIPLIER)
    mixed ^= mixed >> 31
    return mixed.view(np.int64)


def sizes_to_offsets(sizes) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.cumulative_sum(np.asarray(sizes, np.int64), include_initial=True)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def sliding_reduce(values: np.ndarray, window_size: int, combine) -> np.ndarray:
    """Reduce each sliding window to one value by combining spans that double in length and may overlap."""
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        values = combine(values[:-step], values[step:])
        span += step
    return values


def hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the word n-gram that starts at each position."""
    return sliding_reduce(
        word_hashes, ngram_size, lambda left, right: mix64(left) + right
    )


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the texts as a contiguous byte buffer and its offsets. Nulls are treated as empty strings."""
    filled = texts.fill_null("").cast(pa.large_binary())
    _, offset_buffer, data = filled.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        filled.offset : filled.offset + len(filled) + 1
    ]
    return (
        data[offsets[0] : offsets[-1]].to_pybytes() if data else b""
    ), offsets - offsets[0]


def to_list_array(values, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from the raw bytes of `values`, split at the given element offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets if values.itemsize == 1 else offsets * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class Words(NamedTuple):
    """Word `i` is `data[starts[i]:stops[i]]`, and text `t` contains the words from `bounds[t]` to `bounds[t + 1]`."""

    data: bytes
    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all its bytes in 8-byte blocks."""
        blocks = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,)
        )

        def hash_blocks(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
            return mix64(
                mix64(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]) + sizes
            )

        sizes = self.stops - self.starts
        hashes = hash_blocks(self.starts, sizes)
        long_word_idx = np.flatnonzero(sizes > 8)
        n_extra = (sizes[long_word_idx] - 1) >> 3
        word_idx = np.repeat(long_word_idx, n_extra)
        offsets = 8 * concat_ranges(np.ones_like(n_extra), n_extra)
        np.add.at(
            hashes,
            word_idx,
            hash_blocks(self.starts[word_idx] + offsets, sizes[word_idx] - offsets),
        )
        return hashes

    def gram_starts(self, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and the text index of each n-gram. N-grams do not cross text boundaries."""
        counts = np.maximum(np.diff(self.bounds) - ngram_size + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), np.repeat(
            np.arange(len(counts)), counts
        )


def split_words(texts: pa.Array, class_table: bytes = NON_WHITESPACE) -> Words:
    """Split texts into words, on ASCII whitespace by default."""
    data, text_offsets = to_utf8_buffer(texts)
    byte_classes = np.frombuffer(data.translate(class_table), np.uint8)
    is_boundary = np.ones(len(byte_classes) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[text_offsets] = True
    in_word = byte_classes != 0
    starts = np.flatnonzero(is_boundary[:-1] & in_word)
    stops = np.flatnonzero(is_boundary[1:] & in_word) + 1
    return Words(data, starts, stops, np.searchsorted(starts, text_offsets))


def split_normalized_words(texts: pa.Array) -> Words:
    """Split texts into lowercase words, dropping all Unicode punctuation and symbols."""
    cleaned = pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]", " ")
    return split_words(pc.utf8_lower(cleaned), LETTERS_AND_DIGITS)
