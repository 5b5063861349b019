"""A Bloom filter of a table's keys, small enough to broadcast when the table itself is not."""

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    xxhash64,
)

from ticksieve.sources.storage import materialize

# Split-block layout, as in Parquet: a key hashes to a block and sets one bit in each 64-bit word.
_WORD_COLUMNS = tuple(f"_word_{i}" for i in range(8))
# Gives a false positive rate of about 0.1%.
_KEYS_PER_BLOCK = 32
# Caps the filter at about 50 MB. Beyond 16 million keys, the false positive rate increases.
_MAX_BLOCKS = 2**19


class KeyBloomFilter:
    """A Bloom filter that rules out rows with no matching key in ``table``, without a shuffle."""

    def __init__(self, table: DataFrame, keys: Sequence[str], key_count: int):
        self._keys = list(keys)
        self._types = table.select(*keys).dtypes
        self._size = min(max(math.ceil(key_count / _KEYS_PER_BLOCK), 1), _MAX_BLOCKS)
        # Repartition first: hashes are much smaller to shuffle than partially aggregated blocks.
        hashes_df = self._hashed(table).select("_block", "_bits").repartition("_block")
        word_aggs = (
            bit_or(_bit_mask(i)).alias(word) for i, word in enumerate(_WORD_COLUMNS)
        )
        self._blocks = materialize(hashes_df.groupBy("_block").agg(*word_aggs))

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into possible matches and definite non-matches. Matching is null-safe."""
        if rows.select(*self._keys).dtypes != self._types:
            # Equal values of different types hash differently, so no row can be ruled out.
            return rows, rows.limit(0)
        probed_df = self._hashed(rows).join(broadcast(self._blocks), "_block", "left")
        bit_checks = (
            _bit_mask(i).bitwiseAND(col(word)) != 0
            for i, word in enumerate(_WORD_COLUMNS)
        )
        might_match = coalesce(reduce(and_, bit_checks), lit(False))
        temp_columns = ("_block", "_bits", *_WORD_COLUMNS)
        return probed_df.where(might_match).drop(*temp_columns), probed_df.where(
            ~might_match
        ).drop(*temp_columns)

    def _hashed(self, rows: DataFrame) -> DataFrame:
        hashed_df = rows.withColumn("_bits", xxhash64(*self._keys))
        return hashed_df.withColumn("_block", pmod(xxhash64("_bits"), lit(self._size)))


def _bit_mask(word_index: int) -> Column:
    """Return the single-bit mask for a word of the block, selected by six bits of the key hash."""
    return expr(f"shiftleft(1L, int(shiftright(_bits, {6 * word_index}) & 63))")
