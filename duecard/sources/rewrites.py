"""Copy-on-write updates for plain Parquet tables, rewriting only the files that contain the changed keys.

Each file covers one key range, so the cost of a batch scales with the ranges it touches. A small batch is
broadcast, so the existing rows are not shuffled. A large batch uses a regular join, and the result is
repartitioned by range.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duecard.operators.ranges import build_key_filters
from duecard.schema import ID
from duecard.sources.files import normalize_file_uri
from duecard.sources.scratch import materialize, materialize_with_count
from duecard.sources.warehouse import ReplaceFiles

MAX_BROADCAST_CHANGES = 100_000


class FileRewrite:
    """A batch of `changes`, materialized once, and the files in `scan` that contain matching keys.

    `scan` must be a stored table, optionally filtered to the rows that can be affected. If a predicate covering
    all changed keys is already available, pass it as `key_filter` to avoid an extra pass over the changes.
    """

    def __init__(
        self,
        scan: DataFrame,
        changes: DataFrame,
        key: Sequence[str],
        key_filter: Column | None = None,
    ):
        self._key = list(key)
        self.changes, change_count = materialize_with_count(changes)
        self._is_small = change_count <= MAX_BROADCAST_CHANGES
        self._joined = F.broadcast(self.changes) if self._is_small else self.changes
        id_columns = (
            name for name, dtype in changes.dtypes if name in key and dtype == ID
        )
        for predicate in (
            build_key_filters(self.changes, *id_columns).values()
            if key_filter is None
            else [key_filter]
        ):
            scan = scan.filter(predicate)
        self._held = scan.withColumn("file", F.input_file_name()).join(
            self._joined, self._key, "left_semi"
        )
        self._files = [
            normalize_file_uri(row.file)
            for row in self._held.select("file").distinct().collect()
        ]
        self._rows = (
            scan.sparkSession.read.schema(scan.schema).parquet(*self._files)
            if self._files
            else scan.limit(0)
        )

    def unmatched(self) -> DataFrame:
        """Return the changes that have no matching key in the stored table."""
        return self.changes.join(self._held, self._key, "left_anti")

    def replacing(
        self, update: Callable[[DataFrame], DataFrame], added: DataFrame | None = None
    ) -> ReplaceFiles:
        """Build a file replacement that applies `update` and inserts `added` when committed.

        `update` receives every row of the affected files, with a `change` struct that is null for unmatched rows.
        """
        changes = self._joined.select(*self._key, F.struct("*").alias("change"))
        df = update(self._rows.join(changes, self._key, "left")).select(
            self._rows.columns
        )
        if added is not None:
            df = df.unionByName(
                added.repartitionByRange(*self._key) if self._is_small else added
            )
        sorted_df = (
            df.sortWithinPartitions(*self._key)
            if self._is_small
            else df.orderBy(*self._key)
        )
        return ReplaceFiles(sorted_df, self._files, self._key)

    def adding_up(self, added: DataFrame, count_column: str) -> ReplaceFiles:
        """Build a file replacement that adds a large batch's counts to the stored counts in a single shuffle.

        The key is every column except `count_column`. As in `replacing`, rows with a null in the key never match.
        """
        key = [name for name in self._rows.columns if name != count_column]
        df = self._rows.unionByName(added)
        key_not_null = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in key))
        totals = (
            df.filter(key_not_null)
            .repartitionByRange(*key)
            .groupBy(key)
            .agg(F.sum(count_column).alias(count_column))
        )
        totals = materialize(totals.unionByName(df.filter(~key_not_null)), compact=True)
        return ReplaceFiles(totals.sortWithinPartitions(*key), self._files, key)


def merge_rows(scan: DataFrame, updates: DataFrame, *key: str) -> ReplaceFiles:
    """Build a file replacement that upserts `updates` into the stored table by `key`."""

    def apply_updates(joined_df: DataFrame) -> DataFrame:
        return joined_df.select(
            F.coalesce("change", F.struct(*scan.columns)).alias("row")
        ).select("row.*")

    rewrite = FileRewrite(scan, updates.select(scan.columns), key)
    return rewrite.replacing(apply_updates, added=rewrite.unmatched())
