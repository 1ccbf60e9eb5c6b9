"""SCD Type 2 tables, partitioned so that merges do not scan the full history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pagepivot.schemas import TEXT, schema
from pagepivot.sources.buckets import BucketedTable
from pagepivot.sources.selections import Selection, bucket_count, day_column, is_day


class VersionTable(BucketedTable):
    """Versioned page rows with a ``valid_from`` hour and a ``valid_to`` hour (null while open).

    Closed versions are partitioned by their end date, and open versions are hashed by page into
    ``buckets`` buckets. Each row stores its partition in the ``shelf`` column, so the bucket count
    may be changed at any time. New snapshots only affect versions that are open or end after them,
    so the cost of a merge is independent of the amount of earlier history.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        columns: StructType,
        key: Sequence[str],
        buckets: int | None = None,
    ):
        storage_schema = schema(columns, shelf=TEXT)
        super().__init__(
            spark,
            location,
            storage_schema,
            ["shelf", *key, "valid_from"],
            buckets=buckets,
        )

    def read(self, selection: Selection | None = None) -> DataFrame:
        """Read the versions as of the latest commit, optionally filtered to ``selection``."""
        return super().read(selection).drop("shelf")

    def within_reach(self, snapshots: Selection) -> DataFrame:
        """Read the selected pages' versions with ``shelf``, except those closed on earlier days."""
        slices = self._shelves()
        candidate_slices = [
            *snapshots.later_days(slices),
            *snapshots.named_buckets(slices),
        ]
        return snapshots.restrict(self._scan(candidate_slices), ["url"])

    def inputs_since(self, snapshots: Selection) -> DataFrame:
        """Read the selected pages' recorded snapshots from the first selected day onward."""
        return snapshots.restrict(
            self._inputs(snapshots.later_days(self._shelves())), ["url"]
        )

    def revise(
        self, deletes_df: DataFrame, inserts_df: DataFrame, inputs: DataFrame
    ) -> None:
        """Delete the given versions from :meth:`within_reach` and insert new ones in one commit."""
        bucket_when_open = F.when(F.isnull("valid_to"), self._bucket_of("url"))
        output_df = inserts_df.withColumn(
            "shelf", bucket_when_open.otherwise(day_column("valid_to"))
        )
        self.append(output_df, inputs, voided=deletes_df)

    def _shelves(self) -> list[str]:
        self._catch_up()
        if not all(is_day(name) or bucket_count(name) for name in self._parts):
            raise ValueError(
                f"{self.location} is not shelved by day; merge into a new folder"
            )
        return list(self._parts)

    def _bucket(self) -> Column:
        return F.col("shelf")
