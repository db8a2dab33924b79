"""Parity sketches for pruning dissimilar sets without comparing their elements (Sandes, Teodoro and Melo, 2020).

Each element flips one bit. Shared elements cancel, so the Hamming distance between two sketches is a lower bound on the
size of the sets' symmetric difference. Widths are powers of two; XOR-folding a sketch gives the half-width sketch.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from zonepulse.llm.text import sizes_to_offsets, to_list_array, mix64

_MIN_BITS_PER_ELEMENT = 4


def build_parity_sketches(elements: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build a sketch of 64-bit words for each set delimited by `offsets`, using 1/16 to 1/8 of the set's bytes."""
    sizes = np.diff(offsets)
    widths = 2 ** np.ceil(
        np.log2(np.maximum(sizes * _MIN_BITS_PER_ELEMENT / 64, 1))
    ).astype(np.int64)
    word_offsets = sizes_to_offsets(widths)
    bit_indices = mix64(elements) & np.repeat(64 * widths - 1, sizes)
    words = np.zeros(word_offsets[-1], np.int64)
    np.bitwise_xor.at(
        words,
        np.repeat(word_offsets[:-1], sizes) + (bit_indices >> 6),
        1 << (bit_indices & 63),
    )
    return to_list_array(words, word_offsets)


class Sketches:
    """A column of sketches, stored as one matrix per width."""

    def __init__(self, column: pa.ListArray):
        self._widths = pc.list_value_length(column).to_numpy()
        self._places = np.zeros(len(column), np.int64)
        self._matrices = {}
        for width in np.unique(self._widths).tolist():
            rows = np.flatnonzero(self._widths == width)
            self._places[rows] = np.arange(len(rows))
            self._matrices[width] = (
                column.take(rows)
                .flatten()
                .to_numpy()
                .view(np.uint64)
                .reshape(-1, width)
            )

    def least_differences(self, row: int, other_rows: np.ndarray) -> np.ndarray:
        """Return a lower bound on the symmetric difference size between `row` and each of `other_rows`."""
        sketch = self._matrices[self._widths[row]][self._places[row], None]
        lower_bounds = np.zeros(len(other_rows), np.int64)
        for width, matrix in self._matrices.items():
            if (has_width := self._widths[other_rows] == width).any():
                min_width = min(width, sketch.size)
                diff_bits = _xor_fold(
                    matrix[self._places[other_rows[has_width]]], min_width
                ) ^ _xor_fold(sketch, min_width)
                lower_bounds[has_width] = np.bitwise_count(diff_bits).sum(axis=1)
        return lower_bounds


def _xor_fold(matrix: np.ndarray, width: int) -> np.ndarray:
    if matrix.shape[1] == width:
        return matrix
    return np.bitwise_xor.reduce(matrix.reshape(len(matrix), -1, width), axis=1)
