"""Bitmap sets of integer keys, for matching against a large table without shuffling it.

Each row stores a 64-bit word, with one bit for each of 64 consecutive keys. Generated ids are dense, so the keys
of tens of millions of rows can be broadcast. Sparse keys need one word each in the worst case. A set that is too
large to broadcast falls back to a shuffle join, with the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duecard.sources.scratch import materialize_with_count

# Maximum row count for broadcasting a DataFrame with a few numeric columns.
MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(rows: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if `max_rows`, an upper bound on its row count, is small enough."""
    return F.broadcast(rows) if max_rows <= MAX_BROADCAST_ROWS else rows


class KeySet:
    """A materialized bitmap set of values of the `key` column. Nulls are never members."""

    def __init__(self, words: DataFrame, key: str):
        self._words, self._count = materialize_with_count(words)
        self._key = key

    @classmethod
    def of(cls, rows: DataFrame, key: str) -> KeySet:
        """Build the set of keys that occur in `rows`."""
        return cls(_words(rows, key), key)

    @classmethod
    def where_every(cls, rows: DataFrame, key: str, condition: Column) -> KeySet:
        """Build the set of keys for which `condition` is true for at least one row and false for none."""
        passed, failed = (
            F.bit_or(F.when(case, _bit_mask(key)).otherwise(0))
            for case in (condition, ~condition)
        )
        bits = passed.bitwiseAND(F.bitwise_not(failed)).alias("_bits")
        return cls(
            rows.dropna(subset=key).groupBy(_word(key)).agg(bits).filter("_bits != 0"),
            key,
        )

    @classmethod
    def around_repeats(cls, rows: DataFrame, key: str) -> KeySet:
        """Build a superset of the duplicate keys: all keys in any bitmap word that contains a duplicate."""
        return cls(_words(rows, key).filter("_rows > bit_count(_bits)"), key)

    @property
    def is_empty(self) -> bool:
        return not self._count

    @property
    def is_broadcast(self) -> bool:
        """Whether the set is small enough for a broadcast join."""
        return self._count <= MAX_BROADCAST_ROWS

    def inside(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set."""
        return self._join(rows, "left_semi")

    def outside(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set."""
        return self._join(rows, "left_anti")

    def flag(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add a boolean column indicating whether each row's key is in the set."""
        return self._join(rows, "left").select(
            *rows.columns, F.isnotnull("_bits").alias(output_col)
        )

    def _join(self, rows: DataFrame, how: str) -> DataFrame:
        in_set = F.expr(f"shiftright({self._key}, 6) = _word") & (
            F.col("_bits").bitwiseAND(_bit_mask(self._key)) != 0
        )
        return rows.join(broadcast_if_small(self._words, self._count), in_set, how)


class KeyMapping(KeySet):
    """Maps each key to a new integer key. Keys in the same 64-key range with the same offset share a word."""

    def __init__(self, rows: DataFrame, key: str, new_key: str):
        super().__init__(
            _words(rows, key, F.expr(f"{new_key} - ({key} & 63)").alias("_base")), key
        )

    def rewrite(self, rows: DataFrame) -> DataFrame:
        """Replace each row's key with its mapped value. As in an inner join, a row is returned once per match."""
        remapped = self._join(rows, "inner").withColumn(
            self._key, F.expr(f"_base + ({self._key} & 63)")
        )
        return remapped.select(rows.columns)


def _words(rows: DataFrame, key: str, *extra_group_cols: Column) -> DataFrame:
    grouped = rows.dropna(subset=key).groupBy(_word(key), *extra_group_cols)
    return grouped.agg(
        F.bit_or(_bit_mask(key)).alias("_bits"), F.count("*").alias("_rows")
    )


def _word(key: str) -> Column:
    return F.shiftright(key, 6).alias("_word")


def _bit_mask(key: str) -> Column:
    return F.expr(f"shiftleft(1L, int({key} & 63))")
