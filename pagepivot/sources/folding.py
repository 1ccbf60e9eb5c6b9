"""Merge-on-read aggregate tables that ingest batches without reading existing data."""

from collections.abc import Callable, Collection
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame

from pagepivot.sources.buckets import BucketedTable
from pagepivot.sources.selections import Selection, bucket_count


@dataclass
class AggregateTable(BucketedTable):
    """A table that aggregates all rows merged into it with ``fold``, such as a sum or a maximum.

    Each batch is pre-aggregated and appended, so its cost is independent of table size. Reads
    combine the partial aggregates, and compaction persists the result. ``fold`` must give the same
    result regardless of which subsets were pre-aggregated, and must only combine rows with the
    same value in the first key column.

    The number of ``buckets`` may be changed at any time. Compaction moves rows to the new buckets.
    """

    fold: Callable[[DataFrame], DataFrame] = field(kw_only=True)

    def merge(self, df: DataFrame, inputs: DataFrame | None = None) -> None:
        """Upsert ``df``, inserting new keys and updating the aggregates of existing keys."""
        self.append(self.fold(df), inputs)

    def _slices(self, selection: Selection) -> Collection[str] | None:
        if self.hour in self.key or selection.keys.columns[0] not in self.key[:1]:
            return super()._slices(selection)
        self._catch_up()
        slices_without_count = (name for name in self._parts if not bucket_count(name))
        return selection.named_buckets(self._parts).union(slices_without_count)

    def _bucket(self) -> Column:
        return self._bucket_of(self.key[0])

    def _scan(self, slices: Collection[str] | None) -> DataFrame:
        return self.fold(super()._scan(slices)).select(*self.columns.names)
