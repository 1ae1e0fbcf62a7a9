"""A blocked Bloom filter implemented with built-in Spark functions (Putze, Sanders and Singler, WEA 2007).

Each key hashes to one cache-line-sized block and sets one bit in each of the block's eight words. The filter
is materialized once and read as a scalar subquery, which Spark ships with the tasks that probe it.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duecard.sources.scratch import materialize

_BLOCK_WORDS = 8
_BLOCK_BYTES = 8 * _BLOCK_WORDS


@dataclass(frozen=True)
class BlockedBloom:
    """Layout of a blocked Bloom filter. 16 bits per key gives a false positive rate of about 0.1%."""

    blocks: int

    @classmethod
    def sized(
        cls, num_keys: int, bits_per_key: float, max_bytes: int
    ) -> "BlockedBloom":
        """Size a filter for `num_keys` keys. Hitting the `max_bytes` cap adds false positives, never false negatives."""
        return cls(
            max(
                1,
                min(int(num_keys * bits_per_key / 8) + _BLOCK_BYTES - 1, max_bytes)
                // _BLOCK_BYTES,
            )
        )

    def words(self, df: DataFrame, key: Column) -> Column:
        """Build the filter from the keys in `df` and return its bitset as a single array of 64-bit words."""
        hashes = df.select(F.xxhash64(key).alias("hash"))
        word_cols = [f"word_{i}" for i in range(_BLOCK_WORDS)]
        bit_masks = (
            F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)
            for bit in _bits(F.col("hash"))
        )
        empty_blocks = df.sparkSession.range(self.blocks).selectExpr(
            "int(id)", *["0L"] * _BLOCK_WORDS
        )
        blocks = (
            hashes.select(self._block(F.col("hash")), *bit_masks)
            .union(empty_blocks)
            .toDF("block", *word_cols)
            .groupBy("block")
            .agg(F.array(*map(F.bit_or, word_cols)).alias("words"))
        )
        sorted_blocks = F.sort_array(F.collect_list(F.struct("block", "words")))
        return materialize(
            blocks.agg(F.flatten(sorted_blocks["words"]).alias("words"))
        ).scalar()

    def passing(self, bitset: Column, keys: Column) -> Column:
        """Return the elements of the `keys` array that the filter might contain.

        Spark does not allow subqueries inside lambdas, so `bitset` must reference a column set to the filter. If this
        is the column's only use, the optimizer inlines the subquery and the filter is never copied into a row.
        """

        def might_contain(key: Column) -> Column:
            return _let(F.xxhash64(key), probe)

        def probe(key_hash: Column) -> Column:
            def all_bits_set(block: Column) -> Column:
                bit_checks = (
                    F.bit_get(block[i], bit) == 1
                    for i, bit in enumerate(_bits(key_hash))
                )
                return reduce(and_, bit_checks)

            return _let(
                F.slice(bitset, self._block(key_hash) * _BLOCK_WORDS + 1, _BLOCK_WORDS),
                all_bits_set,
            )

        return F.filter(keys, might_contain)

    def _block(self, key_hash: Column) -> Column:
        return F.pmod(F.xxhash64(key_hash), self.blocks).cast("int")


def _bits(key_hash: Column) -> list[Column]:
    """Return one bit position per word in the block, each taken from six bits of the hash."""
    return [
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BLOCK_WORDS)
    ]


def _let(value: Column, predicate: Callable[[Column], Column]) -> Column:
    """Apply `predicate` to `value`, evaluating `value` only once however often the predicate references it."""
    return F.exists(F.array(value), predicate)
