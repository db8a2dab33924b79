"""A bounded-size Bloom filter for pruning rows that cannot match before a join."""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each hash sets three bits in one 64-bit word. The bit array is capped at 32 MiB.
_MAX_WORDS = 2**22
_SHIFTS = (22, 28, 34)


class BloomFilter:
    """Bloom filter over a single-column DataFrame of hashes. Saturation adds false positives, never false negatives."""

    def __init__(self, hashes_df: DataFrame, bits_per_hash: int = 32):
        self._words = np.zeros(
            min(
                1 << (hashes_df.count() * bits_per_hash // 64).bit_length(), _MAX_WORDS
            ),
            np.int64,
        )
        slot, mask = self._place(F.col("hash"))
        slot_masks = (
            hashes_df.toDF("hash")
            .groupBy(slot.alias("slot"))
            .agg(F.bit_or(mask).alias("bits"))
            .toArrow()
        )
        self._words[slot_masks["slot"].to_numpy()] = slot_masks["bits"].to_numpy()

    def _place(self, hash_col: Column) -> tuple[Column, Column]:
        one = F.lit(1).cast("bigint")
        bit_positions = (
            F.shiftright(hash_col, shift).bitwiseAND(63).cast("int")
            for shift in _SHIFTS
        )
        bit_masks = (
            F.call_function("shiftleft", one, position) for position in bit_positions
        )
        mask = reduce(lambda left, right: left.bitwiseOR(right), bit_masks)
        return hash_col.bitwiseAND(len(self._words) - 1).cast("int"), mask

    def split(self, df: DataFrame, hash_col: Column) -> tuple[DataFrame, DataFrame]:
        """Split `df` into rows whose `hash_col` might be in the filter and rows where it is definitely absent."""
        table = pa.table(
            {"words": pa.ListArray.from_arrays([0, len(self._words)], self._words)}
        )
        slot, mask = self._place(hash_col)
        might_contain = (
            df.sparkSession.createDataFrame(table).scalar()[slot].bitwiseAND(mask)
            == mask
        )
        return df.filter(might_contain), df.filter(~might_contain)

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that the filter might contain."""
        words = self._words[hashes & len(self._words) - 1]
        indices = np.flatnonzero(words)
        for shift in _SHIFTS:
            indices = indices[
                words[indices] >> (hashes[indices] >> shift & 63) & 1 == 1
            ]
        return indices
