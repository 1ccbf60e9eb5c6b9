"""Hash-bucketed tables whose bucket count can be adjusted to their size."""

from dataclasses import dataclass

from pyspark.sql import Column

from pagepivot.sources.selections import bucket_count, bucket_name
from pagepivot.sources.store import ROWS, Table


@dataclass
class BucketedTable(Table):
    """A table whose partition names encode the bucket count, so it can change between writes.

    If ``buckets`` is not set, a write reuses the bucket count of the most recently written rows.
    """

    buckets: int | None = None

    def _bucket_of(self, column: str) -> Column:
        return bucket_name(
            column, self._last_count() if self.buckets is None else self.buckets
        )

    def _last_count(self) -> int:
        self._catch_up()
        counts_by_commit = {
            commit: bucket_count(partition_name)
            for partition_name, commits in self._parts.items()
            for commit, parts in commits.items()
            if ROWS in parts and bucket_count(partition_name)
        }
        return (
            counts_by_commit[max(counts_by_commit)]
            if counts_by_commit
            else Table.buckets
        )
